"""Landed network feed documents: parse, validate, flatten and normalise.

A feed document is ``{"network": {...details..., "stations": [...],
"vehicles"?: [...]}}`` landed as ``(network_id, fetched_at, payload)``. The
document is parsed once as a ``VARIANT``; the declared feed schema below is
checked field by field (lax integers, strict text), and one bad station or
vehicle rejects the whole document, as the ingest rules require. The
row-level variant (:func:`judge_stations`) quarantines single stations.

All of this is expression work inside one narrow stage: no UDF, and no
shuffle besides the exact de-duplication of landed rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwise.functions import variant as V
from dockwise.functions.clock import clean_station_clock, parse_station_clock, seconds_between
from dockwise.schemas import EXTRA_KEYS

# Extra keys that hold an integer or a text.
_INT_OR_TEXT_EXTRA = ["renting", "returning", "last_updated", "ebikes", "slots"]


def parse_documents(payloads: DataFrame) -> DataFrame:
    """Attach the parsed document (``doc``) and its network object (``net``)."""
    doc = F.try_parse_json("payload")
    return payloads.withColumn("_doc", doc).withColumn("_net", V.member(F.col("_doc"), "network"))


def location_checks(loc: Column) -> list[tuple[Column, str]]:
    return [
        (V.is_object(loc), "location is not an object"),
        (V.is_text(V.member(loc, "city")), "location.city is not text"),
        (V.is_text(V.member(loc, "country")), "location.country is not text"),
        (V.is_number(V.member(loc, "latitude")), "location.latitude is not a number"),
        (V.is_number(V.member(loc, "longitude")), "location.longitude is not a number"),
    ]


def network_summary_checks(net: Column) -> list[tuple[Column, str]]:
    """Rules shared by catalogue entries and feed documents."""
    company = V.member(net, "company")
    gbfs = V.member(net, "gbfs_href")
    ebikes = V.member(net, "ebikes")
    return [
        (V.is_object(net), "network is not an object"),
        (V.is_text(V.member(net, "id")), "network.id is not text"),
        (V.is_text(V.member(net, "name")), "network.name is not text"),
        (V.is_text(V.member(net, "href")), "network.href is not text"),
        (V.is_text(company) | V.is_text_list(company), "network.company is not text or a list of texts"),
        *location_checks(V.member(net, "location")),
        (V.is_missing(gbfs) | V.is_text(gbfs), "network.gbfs_href is not text"),
        (V.is_missing(ebikes) | V.is_bool(ebikes), "network.ebikes is not boolean"),
    ]


# Station members read once per station, with their variant type, before
# any rule is checked (lambdas get no common-subexpression elimination, so
# each member and type is computed a single time this way).
_STATION_MEMBERS = ["id", "name", "timestamp", "latitude", "longitude", "free_bikes",
                    "empty_slots", "extra"]
_EXTRA_MEMBERS = ["uid", *_INT_OR_TEXT_EXTRA, "has_ebikes", "payment-terminal",
                  "payment_terminal", "payment", "rental_uris"]
_NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def _field(k: str) -> str:
    return k.replace("-", "_dash_")


def station_facts(s: Column) -> Column:
    """Each station member (and each known ``extra`` member) with its type."""
    cols = []
    for k in _STATION_MEMBERS:
        m = V.member(s, k)
        cols += [m.alias(_field(k)), V.vtype(m).alias(_field(k) + "__t")]
    extra = V.member(s, "extra")
    for k in _EXTRA_MEMBERS:
        m = V.member(extra, k)
        cols += [m.alias("x_" + _field(k)), V.vtype(m).alias("x_" + _field(k) + "__t")]
    return F.struct(*cols)


def _t(f: Column, k: str) -> Column:
    return f[_field(k) + "__t"]


def _ok(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _integral(m: Column, t: Column) -> Column:
    numeric = t.rlike(_NUMBER) & (F.try_variant_get(m, "$", "double")
                                  == F.try_variant_get(m, "$", "bigint").cast("double"))
    text = (t == "STRING") & V.is_integer_text(F.try_variant_get(m, "$", "string"))
    return _ok(numeric) | _ok(text)


def _missing_t(t: Column) -> Column:
    return t.isNull() | (t == "VOID")


def station_checks_from_facts(f: Column) -> list[tuple[Column, str]]:
    """The station rules of the feed schema over :func:`station_facts`."""
    def x(k: str) -> tuple[Column, Column]:
        return f["x_" + _field(k)], f["x_" + _field(k) + "__t"]

    extra_rules = [_t(f, "extra").startswith("OBJECT")]
    uid_t = x("uid")[1]
    extra_rules.append(_missing_t(uid_t) | (uid_t == "STRING"))
    for k in _INT_OR_TEXT_EXTRA:
        m, t = x(k)
        extra_rules.append(_missing_t(t) | (t == "STRING") | _integral(m, t))
    for k in ("has_ebikes", "payment-terminal", "payment_terminal"):
        t = x(k)[1]
        extra_rules.append(_missing_t(t) | (t == "BOOLEAN"))
    pay_m, pay_t = x("payment")
    extra_rules.append(_missing_t(pay_t) | V.is_text_list(pay_m))
    uris_t = x("rental_uris")[1]
    extra_rules.append(_missing_t(uris_t) | uris_t.startswith("OBJECT"))
    extra_ok = extra_rules[0]
    for r in extra_rules[1:]:
        extra_ok = extra_ok & _ok(r)
    return [
        (_t(f, "id") == "STRING", "station id is not text"),
        (_t(f, "name") == "STRING", "station name is not text"),
        (_t(f, "timestamp") == "STRING", "station timestamp is not text"),
        (_t(f, "latitude").rlike(_NUMBER), "station latitude is not a number"),
        (_t(f, "longitude").rlike(_NUMBER), "station longitude is not a number"),
        (_integral(f["free_bikes"], _t(f, "free_bikes")), "station free_bikes is not an integer"),
        (_missing_t(_t(f, "empty_slots")) | _integral(f["empty_slots"], _t(f, "empty_slots")),
         "station empty_slots is not an integer"),
        (_missing_t(_t(f, "extra")) | _ok(extra_ok), "station extra is invalid"),
    ]


def station_checks(s: Column) -> list[tuple[Column, str]]:
    """Station rules of the feed schema (a non-object station fails the first)."""
    return station_checks_from_facts(station_facts(s))


def vehicle_checks(x: Column) -> list[tuple[Column, str]]:
    return [
        (V.is_object(x), "vehicle is not an object"),
        (V.is_text(V.member(x, "id")), "vehicle id is not text"),
        (V.is_text(V.member(x, "timestamp")), "vehicle timestamp is not text"),
        (V.is_number(V.member(x, "latitude")), "vehicle latitude is not a number"),
        (V.is_number(V.member(x, "longitude")), "vehicle longitude is not a number"),
    ]


def station_problem(s: Column) -> Column:
    """Why a station element breaks the feed schema, or null."""
    return V.first_failure(station_checks(s))


def _first_element_problem(arr: Column, problem) -> Column:
    return F.try_element_at(F.filter(F.transform(arr, problem), lambda r: r.isNotNull()), F.lit(1))


def document_problem(doc: Column, net: Column) -> Column:
    """Why a whole feed document is rejected, or null when it is valid."""
    stations = V.as_array(V.member(net, "stations"))
    vehicles_v = V.member(net, "vehicles")
    vehicles = V.as_array(vehicles_v)
    head = V.first_failure([(doc.isNotNull(), "payload is not JSON"),
                            (V.is_object(doc), "payload is not an object"),
                            (net.isNotNull(), "no network member")]
                           + network_summary_checks(net)
                           + [(stations.isNotNull(), "network.stations is not an array"),
                              (V.is_missing(vehicles_v) | vehicles.isNotNull(),
                               "network.vehicles is not an array")])
    facts = F.transform(stations, station_facts)
    bad_station = _first_element_problem(
        facts, lambda f: V.first_failure(station_checks_from_facts(f)))
    bad_vehicle = _first_element_problem(vehicles, lambda x: V.first_failure(vehicle_checks(x)))
    return F.coalesce(head, bad_station, bad_vehicle)


def distinct_documents(payloads: DataFrame) -> DataFrame:
    """Landed rows with exact repeats removed (a re-landed document counts once).

    A hash aggregate with a partial step: copies collapse before the payloads'
    only shuffle, so a document landed many times cannot skew a task, and
    adaptive execution sizes the tasks by their data."""
    return payloads.dropDuplicates(["network_id", "fetched_at", "payload"])


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """One row per landed row: ``valid``, and for a rejected one the ``reason``
    and its payload."""
    parsed = parse_documents(payloads)
    reason = document_problem(F.col("_doc"), F.col("_net"))
    return parsed.select("network_id", "fetched_at", reason.isNull().alias("valid"), reason.alias("reason"),
                         F.when(reason.isNotNull(), F.col("payload")).alias("payload"))


def judged_documents(payloads: DataFrame) -> DataFrame:
    """De-duplicated documents with their parse, verdict and reason."""
    parsed = parse_documents(distinct_documents(payloads))
    reason = document_problem(F.col("_doc"), F.col("_net"))
    return parsed.withColumn("_reason", reason)


def valid_documents(payloads: DataFrame) -> DataFrame:
    return judged_documents(payloads).where(F.col("_reason").isNull())


def rejected_documents(payloads: DataFrame) -> DataFrame:
    """Quarantine: rejected documents with their reason, payload kept."""
    return rejected(judged_documents(payloads))


def rejected(judged: DataFrame) -> DataFrame:
    """The rejected ones of judged documents, as landed, with their reason."""
    return judged.where(F.col("_reason").isNotNull()).select(
        "network_id", "fetched_at", "payload", F.col("_reason").alias("reason"))


def feed_rejections(payloads: DataFrame) -> DataFrame:
    """Rejected documents per network, fetch day and reason, with the first
    and last fetch time affected: where feeds break the schema, and since when."""
    judged = judged_documents(payloads).where(F.col("_reason").isNotNull())
    return (judged.groupBy("network_id", F.to_date("fetched_at").alias("date"),
                           F.col("_reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.min("fetched_at").alias("first_fetched_at"),
                 F.max("fetched_at").alias("last_fetched_at")))


def scan_payloads(payloads: DataFrame) -> DataFrame:
    """Unwrap the network envelope of every landed row (repeats kept)."""
    parsed = parse_documents(payloads)
    net = F.col("_net")
    ok = V.is_object(F.col("_doc")) & V.is_object(net)
    vehicles = V.member(net, "vehicles")
    return parsed.select(
        "network_id", "fetched_at", ok.alias("parsed"),
        F.when(ok, V.text(V.member(net, "id"))).alias("network_key"),
        F.when(ok, V.text(V.member(net, "name"))).alias("network_name"),
        F.when(ok, V.text(V.member(V.member(net, "location"), "city"))).alias("city"),
        F.when(ok, F.size(V.as_array(V.member(net, "stations"))).cast("long")).alias("station_count"),
        F.when(ok, F.when(V.is_missing(vehicles), F.lit(0))
               .otherwise(F.size(V.as_array(vehicles)))).cast("long").alias("vehicle_count"),
    )


def parse_allow_list(networks: str | Iterable[str] | None) -> list[str]:
    """Comma-separated ids, trimmed, blanks dropped; empty means no filter."""
    if networks is None:
        return []
    items = networks.split(",") if isinstance(networks, str) else list(networks)
    return [i.strip() for i in items if i and i.strip()]


def select_networks(payloads: DataFrame, networks: str | Iterable[str] | None) -> DataFrame:
    """Keep documents of networks on the allow-list (exact match)."""
    ids = parse_allow_list(networks)
    if not ids:
        return payloads
    return payloads.where(F.col("network_id").isin(ids))


def _stations(valid: DataFrame) -> DataFrame:
    """Explode the stations of valid documents, keeping document order."""
    net = F.col("_net")
    return valid.select(
        "network_id", "fetched_at",
        V.text(V.member(V.member(net, "location"), "city")).alias("city"),
        F.posexplode(V.as_array(V.member(net, "stations"))).alias("_pos", "_s"),
    )


def flatten_stations(payloads: DataFrame) -> DataFrame:
    """One row per station element of every valid document."""
    s = F.col("_s")
    extra = V.member(s, "extra")
    return _stations(valid_documents(payloads)).select(
        "network_id", "fetched_at", "city",
        V.text(V.member(s, "id")).alias("station_id"),
        V.text(V.member(s, "name")).alias("name"),
        V.number(V.member(s, "latitude")).alias("latitude"),
        V.number(V.member(s, "longitude")).alias("longitude"),
        V.integer(V.member(s, "free_bikes")).alias("free_bikes"),
        V.integer(V.member(s, "empty_slots")).alias("raw_empty_slots"),
        V.text(V.member(s, "timestamp")).alias("raw_timestamp"),
        F.when(~V.is_missing(extra), F.to_json(extra)).alias("extra_json"),
    )


def _payment_terminal(extra: Column) -> Column:
    return F.coalesce(V.boolean(V.member(extra, "payment-terminal")),
                      V.boolean(V.member(extra, "payment_terminal")))


def extra_struct(extra: Column) -> Column:
    """The ten known keys as variants (JSON types kept), unknown keys dropped."""
    fields = []
    for k in EXTRA_KEYS:
        if k == "payment_terminal":
            pt = F.coalesce(
                F.when(V.is_bool(V.member(extra, "payment-terminal")), V.member(extra, "payment-terminal")),
                F.when(V.is_bool(V.member(extra, "payment_terminal")), V.member(extra, "payment_terminal")))
            fields.append(pt.alias(k))
        else:
            m = V.member(extra, k)
            fields.append(F.when(~V.is_missing(m), m).alias(k))
    return F.struct(*fields)


def extra_json(extra: Column) -> Column:
    """JSON text of the ten known keys, nulls written out; null without extra."""
    return F.when(~V.is_missing(extra),
                  F.to_json(extra_struct(extra), {"ignoreNullFields": "false"}))


def project_extra(payloads: DataFrame) -> DataFrame:
    """Each station's ``extra`` reduced to the ten known keys, as typed columns."""
    s = F.col("_s")
    extra = V.member(s, "extra")
    has = ~V.is_missing(extra)

    def keep(c: Column) -> Column:
        return F.when(has, c)
    return _stations(valid_documents(payloads)).select(
        "network_id", "fetched_at", V.text(V.member(s, "id")).alias("station_id"),
        has.alias("has_extra"),
        keep(V.value_text(V.member(extra, "uid"))).alias("uid"),
        *[keep(V.value_text(V.member(extra, k))).alias(k)
          for k in ("renting", "returning", "last_updated")],
        keep(V.boolean(V.member(extra, "has_ebikes"))).alias("has_ebikes"),
        keep(V.value_text(V.member(extra, "ebikes"))).alias("ebikes"),
        keep(V.text_list(V.member(extra, "payment"))).alias("payment"),
        keep(_payment_terminal(extra)).alias("payment_terminal"),
        keep(V.value_text(V.member(extra, "slots"))).alias("slots"),
        keep(F.when(V.is_object(V.member(extra, "rental_uris")),
                    F.to_json(V.member(extra, "rental_uris")))).alias("rental_uris"),
    )


def normalize_stations(valid: DataFrame) -> DataFrame:
    """The twelve raw reading columns from the stations of valid documents."""
    s = F.col("_s")
    extra = V.member(s, "extra")
    free = V.integer(V.member(s, "free_bikes"))
    empty = F.coalesce(V.integer(V.member(s, "empty_slots")), F.lit(0).cast("long"))
    extra_slots = V.integer(V.member(extra, "slots"))
    return _stations(valid).select(
        V.text(V.member(s, "id")).alias("station_id"),
        V.text(V.member(s, "name")).alias("name"),
        V.number(V.member(s, "latitude")).alias("latitude"),
        V.number(V.member(s, "longitude")).alias("longitude"),
        free.alias("free_bikes"),
        empty.alias("empty_slots"),
        F.coalesce(extra_slots, free + empty).alias("slots"),
        extra_json(extra).alias("extra"),
        clean_station_clock(V.text(V.member(s, "timestamp"))).alias("timestamp"),
        F.col("fetched_at").alias("ingestion_timestamp"),
        "city",
        F.to_date("fetched_at").alias("date"),
    )


def normalize_readings(payloads: DataFrame, networks: str | Iterable[str] | None = None) -> DataFrame:
    """Readings from all kept valid documents, not written anywhere."""
    return normalize_stations(valid_documents(select_networks(payloads, networks)))


def flatten_vehicles(payloads: DataFrame) -> DataFrame:
    """Dockless vehicles of valid documents, one row per vehicle element."""
    net = F.col("_net")
    valid = valid_documents(payloads)
    x = F.col("_x")
    return valid.select(
        "network_id", "fetched_at",
        V.text(V.member(V.member(net, "location"), "city")).alias("city"),
        F.explode(V.as_array(V.member(net, "vehicles"))).alias("_x"),
    ).select(
        "network_id", "fetched_at", "city",
        V.text(V.member(x, "id")).alias("vehicle_id"),
        V.number(V.member(x, "latitude")).alias("latitude"),
        V.number(V.member(x, "longitude")).alias("longitude"),
        V.text(V.member(x, "timestamp")).alias("timestamp"),
        V.text(V.member(x, "kind")).alias("kind"),
        F.when(~V.is_missing(V.member(x, "extra")), F.to_json(V.member(x, "extra"))).alias("extra_json"),
    )


def judge_stations(payloads: DataFrame) -> DataFrame:
    """Row-level validation: each station judged on its own rules only.

    Input documents need only be JSON with a network object holding a
    stations array; the rest of the document never changes a verdict. The
    JSON of a rejected one comes along, to identify it without a text id."""
    parsed = parse_documents(distinct_documents(payloads))
    net = F.col("_net")
    stations = V.as_array(V.member(net, "stations"))
    s = F.col("_s")
    reason = station_problem(s)
    return (
        parsed.where(V.is_object(net) & stations.isNotNull())
        .select("network_id", "fetched_at", F.posexplode(stations).alias("_pos", "_s"))
        .select("network_id", "fetched_at", V.text(V.member(s, "id")).alias("station_id"),
                reason.isNull().alias("valid"), reason.alias("reason"),
                F.when(reason.isNotNull(), F.to_json("_s")).alias("station"))
    )


def ingest_summary(payloads: DataFrame) -> DataFrame:
    """Documents, successes, failures and stations per network, plus a total
    row with a null network (one ROLLUP pass)."""
    return summarise(judged_documents(payloads))


def summarise(judged: DataFrame) -> DataFrame:
    """:func:`ingest_summary` of documents that are judged already."""
    judged = judged.select(
        "network_id", F.col("_reason").isNull().alias("_ok"),
        F.when(F.col("_reason").isNull(),
               F.size(V.as_array(V.member(F.col("_net"), "stations")))).alias("_n"))
    return (
        judged.rollup("network_id")
        .agg(F.count(F.lit(1)).alias("documents"), F.count_if("_ok").alias("succeeded"),
             F.count_if(~F.col("_ok")).alias("failed"),
             F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("stations"))
    )


def network_feed_freshness(payloads: DataFrame) -> DataFrame:
    """Lag of each valid poll's station clocks behind its fetch time; the pages
    of one poll (same network and fetch time) combine."""
    s = F.col("_s")
    clock = parse_station_clock(clean_station_clock(V.text(V.member(s, "timestamp"))))
    st = _stations(valid_documents(payloads)).select("network_id", "fetched_at", clock.alias("_c"))
    return (
        st.groupBy("network_id", "fetched_at")
        .agg(F.count(F.lit(1)).alias("stations"),
             F.count_if(F.col("_c").isNull()).alias("unparsed_clocks"),
             F.max("_c").alias("_newest"), F.min("_c").alias("_oldest"))
        .select("network_id", "fetched_at", "stations", "unparsed_clocks",
                seconds_between("fetched_at", "_newest").alias("newest_lag_seconds"),
                seconds_between("fetched_at", "_oldest").alias("oldest_lag_seconds"))
    )


def station_sightings(payloads: DataFrame) -> DataFrame:
    """Distinct ``(city, station_id, network_id)`` seen in valid documents."""
    s = F.col("_s")
    return _stations(valid_documents(payloads)).select(
        "city", V.text(V.member(s, "id")).alias("station_id"), "network_id").distinct()


def station_network_map(readings: DataFrame, payloads: DataFrame) -> DataFrame:
    """Which networks each stored station was sighted in; ids shared by
    several networks are flagged as ambiguous."""
    stations = readings.select("city", "station_id").distinct()
    seen = station_sightings(payloads).groupBy("city", "station_id").agg(
        F.array_sort(F.collect_set("network_id")).alias("_nets"))
    return (
        stations.join(seen, ["city", "station_id"], "left")
        .select("city", "station_id",
                F.coalesce(F.col("_nets"), F.array().cast("array<string>")).alias("networks"))
        .withColumn("ambiguous", F.size("networks") > 1)
    )


def json_type(v: Column) -> Column:
    """What a JSON value is; a number of whole value is an integer, however it
    is written. Objects and arrays are told without a look at their members."""
    kind, digits = V.vtype(v), F.try_variant_get(v, "$", "string")
    number = F.try_variant_get(v, "$", "double")
    whole = digits.rlike(r"^-?[0-9]+(\.0*)?\z") | ((kind == "DOUBLE") & (number == F.rint(number)))
    scalar = (F.when(kind == "VOID", "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
              .when(whole, "integer").otherwise("decimal"))
    return F.when(V.is_object(v), "object").when(V.is_array(v), "array").otherwise(scalar)


def feed_schema_drift(payloads: DataFrame) -> DataFrame:
    """The fields that each network's feed sends: at which level, with which
    JSON types, in how many objects, and when first and last.

    All documents with a network object count, also those that the ingest
    rejects. Nothing is assumed about the fields: each object is read as a map."""
    net = F.col("_net")

    def elements(key: str) -> Column:
        return F.coalesce(V.as_array(V.member(net, key)), F.array().cast("array<variant>"))

    def at(level: str, v: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), F.try_variant_get(v, "$", "map<string,variant>").alias("fields"))

    objects = F.concat(
        F.array(at("network", net)), F.transform(elements("stations"), lambda s: at("station", s)),
        F.transform(elements("stations"), lambda s: at("extra", V.member(s, "extra"))),
        F.transform(elements("vehicles"), lambda x: at("vehicle", x)))
    fields = (parse_documents(distinct_documents(payloads)).where(V.is_object(net))
              .select("network_id", "fetched_at", F.explode(objects).alias("_o"))
              .select("network_id", "fetched_at", "_o.level", F.explode("_o.fields").alias("field", "_v")))
    return fields.groupBy("network_id", "level", "field", json_type(F.col("_v")).alias("json_type")).agg(
        F.count(F.lit(1)).alias("occurrences"), F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"))


def sighted_positions(payloads: DataFrame) -> DataFrame:
    """Where valid documents place each station of each network."""
    s = F.col("_s")
    return _stations(valid_documents(payloads)).select(
        "city", V.text(V.member(s, "id")).alias("station_id"), "network_id",
        V.number(V.member(s, "latitude")).alias("latitude"), V.number(V.member(s, "longitude")).alias("longitude")).distinct()
