"""Reports over the typed state tables written as plain SQL.

Each constant states what a report in :mod:`rollcall.plans.reports` returns,
as standard SQL over the tables registered as views under their own names
(online_players, character_names, character_outfit, outfit_names,
faction_names, world_names, frames). They serve as an independent
cross-check of the DataFrame plans.
"""

ONLINE_ROSTER = """
SELECT o.character_id, c.name, f.tag AS faction, w.name AS server
FROM online_players o
JOIN character_names c ON c.id = o.character_id
JOIN faction_names f ON f.id = c.faction_id
JOIN world_names w ON w.id = c.world_id
"""

ONLINE_PLAYERS_GAUGE = f"""
SELECT faction, server, COUNT(*) AS online
FROM ({ONLINE_ROSTER}) r
GROUP BY faction, server
"""

ONLINE_OUTFIT_ROSTER = """
SELECT o.character_id, m.outfit_id, n.alias, n.name, f.tag AS faction, w.name AS server
FROM online_players o
JOIN character_outfit m ON m.character_id = o.character_id AND m.outfit_id <> 0
JOIN outfit_names n ON n.id = m.outfit_id
JOIN faction_names f ON f.id = n.faction_id
JOIN world_names w ON w.id = n.world_id
"""

OUTFIT_MEMBERS_ONLINE = f"""
SELECT alias, name, faction, server, COUNT(*) AS online
FROM ({ONLINE_OUTFIT_ROSTER}) r
GROUP BY alias, name, faction, server
"""

FACTION_BALANCE = f"""
SELECT server, faction, online, online * 1.0 / SUM(online) OVER (PARTITION BY server) AS share
FROM ({ONLINE_PLAYERS_GAUGE}) g
"""

GAUGE_RECONCILIATION = f"""
SELECT w.name AS server,
       COALESCE(p.players, 0) AS players,
       COALESCE(o.outfit_members, 0) AS outfit_members,
       COALESCE(p.players, 0) - COALESCE(o.outfit_members, 0) AS difference
FROM world_names w
LEFT JOIN (SELECT server, SUM(online) AS players FROM ({ONLINE_PLAYERS_GAUGE}) g GROUP BY server) p
  ON p.server = w.name
LEFT JOIN (SELECT server, SUM(online) AS outfit_members FROM ({OUTFIT_MEMBERS_ONLINE}) g GROUP BY server) o
  ON o.server = w.name
"""

UNRESOLVED_ONLINE = """
SELECT o.character_id,
       CASE WHEN c.id IS NULL THEN 'no_profile'
            WHEN f.id IS NULL THEN 'unknown_faction'
            ELSE 'unknown_world' END AS reason
FROM online_players o
LEFT JOIN character_names c ON c.id = o.character_id
LEFT JOIN faction_names f ON f.id = c.faction_id
LEFT JOIN world_names w ON w.id = c.world_id
WHERE c.id IS NULL OR f.id IS NULL OR w.id IS NULL
"""

TOP_OUTFITS_ONLINE = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY online DESC, alias ASC NULLS FIRST, name ASC NULLS FIRST,
                              faction ASC NULLS FIRST, server ASC NULLS FIRST) AS INTEGER) AS rank,
       alias, name, faction, server, online
FROM ({OUTFIT_MEMBERS_ONLINE}) g
ORDER BY rank
LIMIT 10
"""

FRESH_MEMBERSHIPS = """
SELECT character_id, outfit_id, updated
FROM character_outfit
WHERE updated > TIMESTAMPTZ '2026-03-02 00:00:00+00' - INTERVAL 48 HOUR
"""

DUPLICATE_DELIVERIES = """
SELECT seq, MIN(received_at) AS received_at, COUNT(*) AS copies
FROM frames
GROUP BY seq
HAVING COUNT(*) > 1
"""
