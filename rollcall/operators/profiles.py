"""Decoding landed profile-lookup responses into typed profile records.

A response body is ``{"character_list":[...],"returned":n}``. Each element is
one character record with an optional nested ``outfit``. Decoding is strict
(see :mod:`rollcall.functions.strict`): every id, count and epoch value is a
JSON string holding an optional sign and ASCII digits.

Each body is parsed once; record members are pulled out and typed with
higher-order functions over the record array (``transform``/``exists``), so
deciding whether a response is usable needs no shuffle, and records are
exploded only afterwards. Any error in a response voids the whole response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions import strict
from rollcall.functions.plan import computed_once
from rollcall.functions.time import epoch_seconds_to_ts

# Outfit members that must be JSON strings when present.
OUTFIT_TEXT_FIELDS = ["alias", "alias_lower", "name", "name_lower"]
# Outfit members that must be quoted 64-bit integers once a leader is present.
OUTFIT_NUMBER_FIELDS = ["leader_character_id", "member_count", "outfit_id",
                        "outfit_id_merged", "time_created"]
CHARACTER_FIELDS = ["character_id", "faction_id", "world_id", "name", "name.first"]


def one_per_response(responses: DataFrame) -> DataFrame:
    """Keep one row per ``response_seq``; copies of a response are identical."""
    return responses.dropDuplicates(["response_seq"])


def _key(field: str) -> str:
    return field.replace(".", "_")


# ----------------------------------------------------------------------------
# Per-record decoding, written for use inside higher-order functions
# ----------------------------------------------------------------------------

def _record_members(rec: Column) -> Column:
    """Stage 1: the record and each member it may carry, as variants."""
    o = strict.member(rec, "$.outfit")
    return F.struct(
        rec.alias("rec"),
        strict.is_object(rec).alias("rec_obj"),
        *[strict.member(rec, f"$.{f}").alias(f"c_{_key(f)}") for f in CHARACTER_FIELDS],
        o.alias("o"),
        *[strict.member(o, f"$.{f}").alias(f"o_{f}") for f in OUTFIT_TEXT_FIELDS + OUTFIT_NUMBER_FIELDS],
    )


def _record_texts(m: Column) -> Column:
    """Stage 2: JSON kinds and string values of the members."""
    cols = [m["rec"].alias("rec"), m["rec_obj"].alias("rec_obj"),
            strict.is_absent(m["o"]).alias("o_absent"), strict.is_object(m["o"]).alias("o_obj")]
    for f in CHARACTER_FIELDS:
        c = m[f"c_{_key(f)}"]
        check = strict.is_object if f == "name" else strict.is_string
        cols += [strict.wrong_type(c, check).alias(f"c_{_key(f)}_bad"),
                 strict.is_absent(c).alias(f"c_{_key(f)}_absent"),
                 strict.text(c).alias(f"c_{_key(f)}_s")]
    for f in OUTFIT_TEXT_FIELDS + OUTFIT_NUMBER_FIELDS:
        c = m[f"o_{f}"]
        cols += [strict.wrong_type(c, strict.is_string).alias(f"o_{f}_bad"),
                 strict.is_absent(c).alias(f"o_{f}_absent"),
                 strict.text(c).alias(f"o_{f}_s")]
    return F.struct(*cols)


def _record_decoded(t: Column) -> Column:
    """Stage 3: statuses, first failing field and typed values of one record."""
    cid = strict.strict_long(t["c_character_id_s"])
    fid = strict.strict_int(t["c_faction_id_s"])
    wid = strict.strict_int(t["c_world_id_s"])
    no_world = t["c_world_id_absent"] | (t["c_world_id_s"] == F.lit(""))
    c_err = (F.when(~t["rec_obj"], F.lit("record"))
             .when(t["c_character_id_bad"] | cid.isNull(), F.lit("character_id"))
             .when(t["c_faction_id_bad"] | fid.isNull(), F.lit("faction_id"))
             .when(t["c_world_id_bad"] | (~no_world & wid.isNull()), F.lit("world_id"))
             .when(t["c_name_bad"], F.lit("name"))
             .when(t["c_name_first_bad"], F.lit("name.first")))
    c_status = (F.when(c_err.isNotNull(), F.lit("error"))
                .when(no_world, F.lit("no_world")).otherwise(F.lit("ok")))

    nums = {f: strict.strict_long(t[f"o_{f}_s"]) for f in OUTFIT_NUMBER_FIELDS}
    no_leader = t["o_leader_character_id_absent"] | (t["o_leader_character_id_s"] == F.lit(""))
    o_err = F.when(~t["o_absent"] & ~t["o_obj"], F.lit("outfit"))
    for f in OUTFIT_TEXT_FIELDS + OUTFIT_NUMBER_FIELDS:
        o_err = o_err.when(t[f"o_{f}_bad"], F.lit(f"outfit.{f}"))
    o_err = o_err.when(no_leader, F.lit(None).cast("string"))
    for f in OUTFIT_NUMBER_FIELDS:
        o_err = o_err.when(nums[f].isNull(), F.lit(f"outfit.{f}"))
    o_err = F.when(~t["o_absent"], o_err)
    o_status = (F.when(t["o_absent"], F.lit("absent"))
                .when(o_err.isNotNull(), F.lit("error"))
                .when(no_leader, F.lit("no_leader")).otherwise(F.lit("ok")))

    def text(f: str) -> Column:
        return F.coalesce(t[f"o_{f}_s"], F.lit(""))

    return F.struct(
        F.to_json(t["rec"]).alias("record"),
        c_status.alias("c_status"), c_err.alias("c_error"),
        cid.alias("character_id"), fid.alias("faction_id"), wid.alias("world_id"),
        F.coalesce(t["c_name_first_s"], F.lit("")).alias("name"),
        o_status.alias("o_status"), o_err.alias("o_error"),
        *[nums[f].alias(f"n_{f}") for f in OUTFIT_NUMBER_FIELDS],
        *[text(f).alias(f"t_{f}") for f in ("alias", "name", "alias_lower", "name_lower")],
    )


def parsed_responses(responses: DataFrame) -> DataFrame:
    """Every landed response row with ``body_error`` and the record array ``_arr``.

    Parsing runs on the landed rows as they are spread over the cluster;
    copies of a response are removed afterwards (``one_per_response``), so
    the de-duplicating shuffle never funnels the parsing into few tasks.
    """
    keep = [c for c in responses.columns if c != "body"]
    parsed = responses.select(
        *keep, strict.parse(F.col("body")).alias("_v"), strict.starts_object(F.col("body")).alias("_obj"))
    top = parsed.select(
        *keep, F.col("_v").isNull().alias("_bad"), "_obj",
        strict.member(F.col("_v"), "$.returned").alias("_ret"),
        strict.member(F.col("_v"), "$.character_list").alias("_cl"),
        F.try_variant_get(F.col("_v"), "$.character_list", "array<variant>").alias("_arr"))
    return computed_once(top.select(
        *keep,
        F.when(F.col("_bad") | ~F.col("_obj"), F.lit("body"))
        .when(strict.wrong_type(F.col("_ret"), strict.is_number), F.lit("returned"))
        .when(strict.wrong_type(F.col("_cl"), strict.is_array), F.lit("character_list")).alias("body_error"),
        "_arr"))


def record_rows(parsed: DataFrame) -> DataFrame:
    """One row per distinct record: ``response_seq``, ``pos``, decoded struct ``r``, ``usable``.

    Records are decoded in staged projections (members, then kinds and
    strings, then typed values) so each member is read once per record.
    Rows are then clustered by ``response_seq``: landed copies are dropped
    and a response is usable when its body is sound and none of its records
    has an error, both within that one clustering.
    """
    keep = [c for c in parsed.columns if c != "_arr"]
    rows = parsed.select(*keep, F.posexplode("_arr").alias("pos", "rec"))
    keep = keep + ["pos"]
    staged = (rows.select(*keep, _record_members(F.col("rec")).alias("m"))
              .select(*keep, _record_texts(F.col("m")).alias("t"))
              .select(*keep, _record_decoded(F.col("t")).alias("r")))
    staged = computed_once(staged.withColumn("pos", F.col("pos").cast("int")))
    # Landed copies of a response decode to identical rows: drop exact
    # duplicates (a hash aggregate) within the response_seq clustering.
    distinct = staged.repartition("response_seq").distinct()
    bad = (F.col("r.c_status") == "error") | (F.col("r.o_status") == "error")
    any_bad = F.max(bad).over(Window.partitionBy("response_seq"))
    return distinct.withColumn("usable", F.col("body_error").isNull() & ~any_bad)


def _records(responses: DataFrame, usable_only: bool = False) -> DataFrame:
    rows = record_rows(parsed_responses(responses))
    return rows.where("usable") if usable_only else rows


# ----------------------------------------------------------------------------
# Operators
# ----------------------------------------------------------------------------

def explode_profiles(responses: DataFrame) -> DataFrame:
    """One row per returned record: ``(response_seq, pos, fetched_at, record)``."""
    return _records(responses).select("response_seq", "pos", "fetched_at", F.col("r.record").alias("record"))


def decode_characters(responses: DataFrame) -> DataFrame:
    """Typed character part of each record; status ok / no_world / error."""
    r = _records(responses)
    st = F.col("r.c_status")
    err, nw = st == "error", st == "no_world"
    return r.select(
        "response_seq", "pos", st.alias("status"),
        F.when(~err, F.col("r.character_id")).alias("character_id"),
        F.when(~err, F.col("r.faction_id")).alias("faction_id"),
        F.when(nw, F.lit(0)).when(~err, F.col("r.world_id")).alias("world_id"),
        F.when(nw, F.lit("")).when(~err, F.col("r.name")).alias("name"))


def _outfit_select(st: Column) -> list[Column]:
    typed = st == "ok"
    zero = st.isin("absent", "no_leader")
    texts_kept = st.isin("ok", "no_leader", "absent")

    def number(f: str) -> Column:
        return F.when(zero, F.lit(0).cast("bigint")).when(typed, F.col(f"r.n_{f}"))

    return [
        number("outfit_id").alias("outfit_id"),
        number("outfit_id_merged").alias("merged_id"),
        number("leader_character_id").alias("leader_id"),
        number("member_count").alias("member_count"),
        *[F.when(texts_kept, F.col(f"r.t_{f}")).alias(f) for f in ("alias", "name", "alias_lower", "name_lower")],
        F.when(typed, epoch_seconds_to_ts(F.col("r.n_time_created"))).alias("time_created"),
    ]


def decode_outfits(responses: DataFrame) -> DataFrame:
    """Typed outfit part of each record; status ok / absent / no_leader / error."""
    r = _records(responses)
    st = F.col("r.o_status")
    return r.select("response_seq", "pos", st.alias("status"), *_outfit_select(st))


def profile_issues(responses: DataFrame) -> DataFrame:
    """Warnings and errors per response: ``(response_seq, pos, issue, field)``."""
    return issues_of(parsed_responses(responses))


def issues_of(parsed: DataFrame) -> DataFrame:
    """``profile_issues`` of already parsed responses (see ``parsed_responses``)."""
    body_rows = one_per_response(parsed).where(F.col("body_error").isNotNull()).select(
        "response_seq", F.lit(None).cast("int").alias("pos"), F.lit("error").alias("issue"),
        F.col("body_error").alias("field"))
    recs = record_rows(parsed)
    c_st, o_st = F.col("r.c_status"), F.col("r.o_status")
    issues = F.array(
        F.when(c_st == "no_world", F.struct(F.lit("no_world").alias("issue"), F.lit("world_id").alias("field"))),
        F.when(o_st == "no_leader",
               F.struct(F.lit("no_leader").alias("issue"), F.lit("leader_character_id").alias("field"))),
        F.when((c_st == "error") | (o_st == "error"),
               F.struct(F.lit("error").alias("issue"),
                        F.coalesce(F.col("r.c_error"), F.col("r.o_error")).alias("field"))),
    )
    rec_rows = (recs.select("response_seq", "pos", F.explode(F.array_compact(issues)).alias("i"))
                .select("response_seq", "pos", "i.issue", "i.field"))
    return body_rows.unionByName(rec_rows)


def normalize_profiles(responses: DataFrame) -> DataFrame:
    """Typed profile records of usable responses.

    Columns: response_seq, pos, fetched_at, character_id, name, faction_id,
    world_id, outfit_id, outfit_alias, outfit_name, outfit_merged_id,
    leader_id, member_count, time_created. A record without world gets name ''
    and world 0; an absent or leaderless outfit gets outfit id 0.
    """
    return records_of(parsed_responses(responses))


def records_of(parsed: DataFrame) -> DataFrame:
    """``normalize_profiles`` of already parsed responses (see ``parsed_responses``)."""
    r = record_rows(parsed).where("usable")
    nw = F.col("r.c_status") == "no_world"
    cols = _outfit_select(F.col("r.o_status"))
    return r.select(
        "response_seq", "pos", "fetched_at",
        F.col("r.character_id").alias("character_id"),
        F.when(nw, F.lit("")).otherwise(F.col("r.name")).alias("name"),
        F.col("r.faction_id").alias("faction_id"),
        F.when(nw, F.lit(0)).otherwise(F.col("r.world_id")).alias("world_id"),
        cols[0].alias("outfit_id"),
        cols[4].alias("outfit_alias"),
        cols[5].alias("outfit_name"),
        cols[1].alias("outfit_merged_id"),
        cols[2].alias("leader_id"),
        cols[3].alias("member_count"),
        cols[8].alias("time_created"),
    )


def lookup_yield(responses: DataFrame) -> DataFrame:
    """Per response: ids asked for, records returned, ids missing, usable."""
    return yield_of(parsed_responses(responses))


def yield_of(parsed: DataFrame) -> DataFrame:
    """``lookup_yield`` of already parsed responses (see ``parsed_responses``)."""
    errors = (record_rows(parsed).where((F.col("r.c_status") == "error") | (F.col("r.o_status") == "error"))
              .select("response_seq").distinct().withColumn("_rec_error", F.lit(True)))
    asked = F.array_distinct(F.filter(
        F.transform(F.split(F.coalesce(F.col("request_ids"), F.lit("")), ","), lambda x: F.trim(x)),
        lambda x: x != F.lit("")))
    got = F.transform(F.coalesce(F.col("_arr"), F.array().cast("array<variant>")),
                      lambda r: F.try_variant_get(r, "$.character_id", "string"))
    return one_per_response(parsed).join(errors, "response_seq", "left").select(
        "response_seq", "fetched_at",
        F.size(asked).cast("int").alias("requested"),
        F.coalesce(F.size(F.col("_arr")), F.lit(0)).cast("int").alias("returned"),
        F.size(F.filter(asked, lambda x: ~F.coalesce(F.array_contains(got, x), F.lit(False))))
        .cast("int").alias("missing"),
        (F.col("body_error").isNull() & F.col("_rec_error").isNull()).alias("usable"))
