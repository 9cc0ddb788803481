"""Delivery contracts: checks on landed files and control files, and the gate.

A delivery is one (feed, source_code, folder_date) of the landing area. Every
check is computed from per-file aggregates of the row tables, one row per file.
Jobs that run several checks store these once; the row tables are never joined
row by row against the much smaller file registry.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.parse import (
    parse_date_prefix,
    parse_iso_date,
    parse_price,
    parse_wallclock_timestamp,
)
from leadlens.functions.text import clean_enum, clean_text
from leadlens.operators.quality import CONTACT_SOURCES, PROPERTY_TYPES
from leadlens.sources.tables import CONTACT_COLUMNS, LISTING_COLUMNS, LISTING_OPTIONAL_COLUMNS

DELIVERY_KEY = ("feed", "source_code", "folder_date")
# Names of the gate's checks, in the order reasons are reported.
GATE_CHECKS = ("manifest", "headers", "volume")
VOLUME_TOLERANCE = 0.5


def _contract(feed: Column) -> tuple[Column, Column]:
    """(mandatory, optional) column-name arrays of a feed."""
    mandatory = F.when(feed == "listings", F.array(*[F.lit(c) for c in LISTING_COLUMNS])).otherwise(
        F.array(*[F.lit(c) for c in CONTACT_COLUMNS])
    )
    optional = F.when(feed == "listings", F.array(*[F.lit(c) for c in LISTING_OPTIONAL_COLUMNS])).otherwise(
        F.array().cast("array<string>")
    )
    return mandatory, optional


def listing_type_failure(prefix: str = "") -> Column:
    """A listing line holding a non-NULL price or date that staging turns into NULL."""
    def bad(col: str, parsed: Column) -> Column:
        return F.col(prefix + col).isNotNull() & parsed.isNull()

    return (
        bad("price", parse_price(prefix + "price"))
        | bad("created_at", parse_date_prefix(prefix + "created_at"))
        | bad("updated_at", parse_date_prefix(prefix + "updated_at"))
    )


def contact_type_failure(prefix: str = "") -> Column:
    """A contact line holding a non-NULL timestamp that staging turns into NULL."""
    return F.col(prefix + "contact_timestamp").isNotNull() & parse_wallclock_timestamp(prefix + "contact_timestamp").isNull()


def file_line_stats(listing_rows: DataFrame, contact_rows: DataFrame) -> DataFrame:
    """Per file_id: data lines and lines with a value that fails its type."""
    per_listing_file = listing_rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(listing_type_failure()).alias("type_failures")
    )
    per_contact_file = contact_rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(contact_type_failure()).alias("type_failures")
    )
    return per_listing_file.unionByName(per_contact_file)


def header_names(header: Column) -> Column:
    """Header split on commas, each name trimmed and lower-cased."""
    return F.transform(F.split(header, ","), lambda x: F.lower(F.trim(x)))


def column_findings(feed: Column, names: Column, empty: Column) -> tuple[Column, Column, Column]:
    """(missing, extra, in_order) of a file's trimmed, lower-case column names against its feed's contract."""
    mandatory, optional = _contract(feed)
    missing = F.when(empty, mandatory).otherwise(F.filter(mandatory, lambda m: ~F.array_contains(names, m)))
    extra = F.when(empty, F.array().cast("array<string>")).otherwise(
        F.filter(names, lambda n: ~F.array_contains(mandatory, n) & ~F.array_contains(optional, n))
    )
    present_in_header_order = F.filter(names, lambda n: F.array_contains(mandatory, n))
    present_in_contract_order = F.filter(mandatory, lambda m: F.array_contains(names, m))
    return missing, extra, F.when(empty, F.lit(True)).otherwise(present_in_header_order == present_in_contract_order)


def check_headers(files: DataFrame, line_stats: DataFrame) -> DataFrame:
    """Per delivered file: missing and extra columns, order, case, emptiness and type failures."""
    empty = F.col("header").isNull()
    missing, extra, in_order = column_findings(F.col("feed"), header_names(F.col("header")), empty)
    exact_case = F.when(empty, F.lit(True)).otherwise(F.col("header") == F.lower(F.col("header")))
    stats = line_stats.select("file_id", "type_failures")
    return files.join(stats, "file_id", "left").select(
        "file_id",
        "file_path",
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
        in_order.alias("in_order"),
        exact_case.alias("exact_case"),
        empty.alias("empty_file"),
        F.coalesce("type_failures", F.lit(0)).cast("long").alias("type_failures"),
        (~empty & (F.size(missing) == 0)).alias("passed"),
    )


# Types that a Parquet delivery must have; all other columns are free.
PARQUET_TYPES = {"price": "bigint", "created_at": "date", "updated_at": "date", "contact_timestamp": "timestamp"}


def check_parquet_headers(schemas: DataFrame) -> DataFrame:
    """Per delivered Parquet file: columns against the feed's contract, and columns of a wrong type.

    ``schemas`` is the table of :func:`leadlens.sources.parquet_files.file_schemas`. A file
    that cannot be read misses all columns. Of a repeated name the first column counts; a
    column without any value has no wrong type.
    """
    names = F.transform("columns", lambda c: F.lower(F.trim(c["name"])))
    table = schemas.withColumn("names", names)
    missing, extra, in_order = column_findings(F.col("feed"), F.col("names"), ~F.col("readable"))
    mandatory, _ = _contract(F.col("feed"))
    expected = F.create_map(*[F.lit(x) for pair in PARQUET_TYPES.items() for x in pair])
    stored = lambda name: F.get("columns", F.array_position("names", name).cast("int") - 1)["type"]
    wrong = F.filter(mandatory, lambda m: F.coalesce(~stored(m).isin("void") & (stored(m) != F.try_element_at(expected, m)), F.lit(False)))
    return table.select(
        "file_path",
        "readable",
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
        in_order.alias("in_order"),
        wrong.alias("wrong_types"),
        (F.col("readable") & (F.size(missing) == 0) & (F.size(wrong) == 0)).alias("passed"),
    )


def control_folder_date(control_path: Column) -> Column:
    """Date segment of ``FEED/YYYY-MM-DD/SOURCE/control.json``."""
    return F.split(control_path, "/").getItem(1)


def check_manifest(files: DataFrame, controls: DataFrame, line_stats: DataFrame) -> DataFrame:
    """Per delivery (and per unmatched control): counts, date and schema version against the control."""
    has_flag = F.array_contains(header_names(F.col("header")), F.lit("furnished_flag"))
    deliveries = (
        files.join(line_stats.select("file_id", "lines"), "file_id", "left")
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.count(F.lit(1)).alias("files_seen"),
            F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("rows_seen"),
            F.max(F.coalesce(has_flag, F.lit(False)).cast("int")).alias("_v2"),
        )
    )
    latest_control = (
        controls.select(
            "feed",
            "source_code",
            control_folder_date(F.col("control_path")).alias("folder_date"),
            "data_date",
            "schema_version",
            "file_count",
            "row_count",
            "landed_at",
        )
        .groupBy(*DELIVERY_KEY)
        .agg(F.max_by(F.struct("data_date", "schema_version", "file_count", "row_count"), "landed_at").alias("c"))
    )
    joined = deliveries.join(latest_control, list(DELIVERY_KEY), "full_outer")
    found = F.col("c").isNotNull()
    files_seen = F.coalesce("files_seen", F.lit(0)).cast("long")
    rows_seen = F.coalesce("rows_seen", F.lit(0)).cast("long")
    expected_version = F.when(F.coalesce(F.col("_v2"), F.lit(0)) == 1, F.lit("v2")).otherwise(F.lit("v1"))
    date_ok = F.coalesce(F.col("c.data_date") == F.col("folder_date"), F.lit(False))
    version_ok = F.coalesce(F.col("c.schema_version") == expected_version, F.lit(False))
    files_ok = F.coalesce(F.col("c.file_count") == files_seen, F.lit(False))
    rows_ok = F.coalesce(F.col("c.row_count") == rows_seen, F.lit(False))
    return joined.select(
        *DELIVERY_KEY,
        found.alias("control_found"),
        files_seen.alias("files_seen"),
        F.col("c.file_count").alias("files_claimed"),
        rows_seen.alias("rows_seen"),
        F.col("c.row_count").alias("rows_claimed"),
        date_ok.alias("date_ok"),
        version_ok.alias("version_ok"),
        (found & files_ok & rows_ok & date_ok & version_ok).alias("passed"),
    )


def check_time_zones(files: DataFrame, controls: DataFrame, sources: DataFrame) -> DataFrame:
    """Per delivery: the time zone its latest control states against the one its sender declared.

    Of controls that landed last together, the first zone in byte order counts. Names are
    trimmed, empty ones are NULL, and a delivery passes only if both are known and equal.
    """
    zone = F.when(F.trim("time_zone") != "", F.trim("time_zone"))
    latest = F.struct((-F.unix_micros(F.col("landed_at").cast("timestamp"))).alias("age"), zone.isNull().alias("unknown"), zone.alias("zone"))
    stated = (
        controls.withColumn("folder_date", control_folder_date(F.col("control_path")))
        .groupBy(*DELIVERY_KEY)
        .agg(F.min(latest).alias("latest"))
        .select(*DELIVERY_KEY, F.col("latest.zone").alias("control_zone"))
    )
    declared = sources.select("source_code", zone.alias("declared_zone"))
    return (
        files.select(*DELIVERY_KEY)
        .distinct()
        .join(stated, list(DELIVERY_KEY), "left")
        .join(declared, "source_code", "left")
        .select(*DELIVERY_KEY, "control_zone", "declared_zone", F.coalesce(F.col("control_zone") == F.col("declared_zone"), F.lit(False)).alias("passed"))
    )


def schema_drift_log(files: DataFrame) -> DataFrame:
    """Columns that a sender added or dropped compared with its previous delivery of the feed.

    A delivery's columns are the names that the headers of all its files share, whatever
    their order or case. Files without a header or outside dated folders don't count.
    Returns a row per delivery that differs; a sender's first one has none.
    """
    dated = files.withColumn("data_date", parse_iso_date("folder_date")).where("data_date is not null and header is not null")
    key = ["feed", "source_code", "data_date"]
    names = F.array_distinct(F.filter(header_names(F.col("header")), lambda n: n != ""))
    shared = (
        dated.groupBy(*key, names.alias("names"))
        .agg(F.count(F.lit(1)).alias("files"))
        .groupBy(*key)
        .agg(F.collect_list("names").alias("headers"))
        .select(*key, F.array_sort(F.aggregate("headers", F.get("headers", F.lit(0)), F.array_intersect)).alias("names"))
    )
    before = Window.partitionBy("feed", "source_code").orderBy("data_date")
    compared = shared.withColumns({"previous_date": F.lag("data_date").over(before), "previous": F.lag("names").over(before)})
    return compared.where("previous_date is not null and names != previous").select(
        *key, "previous_date", F.array_except("names", "previous").alias("added_columns"), F.array_except("previous", "names").alias("removed_columns")
    )


def sender_calendar(dated: DataFrame) -> DataFrame:
    """Every day from the first to the last ``data_date`` of each (feed, source_code)."""
    span = dated.groupBy("feed", "source_code").agg(F.min("data_date").alias("lo"), F.max("data_date").alias("hi"))
    return span.select("feed", "source_code", F.explode(F.sequence("lo", "hi")).alias("data_date"))


def check_volume(files: DataFrame, line_stats: DataFrame, tolerance: float = VOLUME_TOLERANCE) -> DataFrame:
    """Per feed, sender and calendar day: lines delivered, the previous day's, and a verdict."""
    dated = files.select("feed", "source_code", "file_id", parse_iso_date("folder_date").alias("data_date")).where(
        F.col("data_date").isNotNull()
    )
    daily = (
        dated.join(line_stats.select("file_id", "lines"), "file_id", "left")
        .groupBy("feed", "source_code", "data_date")
        .agg(F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("line_count"))
    )
    days = sender_calendar(dated).join(daily, ["feed", "source_code", "data_date"], "left")
    order = Window.partitionBy("feed", "source_code").orderBy("data_date")
    line_count = F.coalesce("line_count", F.lit(0)).cast("long")
    with_prev = days.select(
        "feed", "source_code", "data_date", line_count.alias("line_count")
    ).withColumn("previous_line_count", F.lag("line_count").over(order))
    prev = F.col("previous_line_count")
    within = F.abs(F.col("line_count") - prev) <= F.lit(tolerance) * prev
    passed = (F.col("line_count") > 0) & (prev.isNull() | (prev == 0) | within)
    return with_prev.withColumn("passed", F.coalesce(passed, F.lit(False)))


def file_statistics(listing_rows: DataFrame, contact_rows: DataFrame) -> DataFrame:
    """Per file_id: ``lines``, ``type_failures`` and ``violations`` of the row contract, by rule.

    All checks of a delivery can work from this table, so the rows are read once. Lines are
    summed per file and key first; a key with more than one line is repeated.
    """

    def per_file(rows: DataFrame, key: str, type_failure: Column, per_line: dict[str, Column]) -> DataFrame:
        flags = {"type_failures": type_failure, **per_line}
        lines = rows.select("file_id", clean_text(key).alias("_key"), *[c.alias(n) for n, c in flags.items()])
        keys = lines.groupBy("file_id", "_key").agg(F.count(F.lit(1)).alias("lines"), *[F.count_if(n).alias(n) for n in flags])
        missing = F.coalesce(F.col("_key") == "", F.lit(True))
        rules = {
            "missing_key": F.when(missing, F.col("lines")),
            "duplicate_key": F.when(~missing & (F.col("lines") > 1), F.col("lines")),
            **{n: F.col(n) for n in per_line},
        }
        total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
        counts = [F.struct(F.lit(n).alias("rule"), total(c).alias("violations")) for n, c in rules.items()]
        return keys.groupBy("file_id").agg(total("lines").alias("lines"), total("type_failures").alias("type_failures"), F.array(*counts).alias("violations"))

    listing_rules = {
        "bad_enum": F.coalesce(~clean_enum("property_type").isin(*PROPERTY_TYPES), F.lit(True)),
        "negative_price": F.coalesce(parse_price("price") < 0, F.lit(False)),
    }
    source = clean_enum("contact_source")
    contact_rules = {
        "bad_timestamp": parse_wallclock_timestamp("contact_timestamp").isNull(),
        "bad_enum": source.isNotNull() & ~source.isin(*CONTACT_SOURCES),
    }
    return per_file(listing_rows, "listing_id", listing_type_failure(), listing_rules).unionByName(
        per_file(contact_rows, "contact_id", contact_type_failure(), contact_rules)
    )


def check_row_contract(statistics: DataFrame) -> DataFrame:
    """Per file and rule, the number of lines breaking the row-level data contract.

    ``statistics`` is the table of :func:`file_statistics`.
    """
    return statistics.select("file_id", F.inline("violations")).where("violations > 0")


def check_delivery_sla(files: DataFrame, sources: DataFrame) -> DataFrame:
    """Per feed, sender and calendar day: on_time, late or missing against the sender's deadline.

    The deadline of day d is ``deadline_hour``:00 on d + 1, wall-clock in the sender's
    time zone; landing times are instants. Folders not named ``YYYY-MM-DD`` are
    reported once each as misnamed. The sender registry is a fixed, small table. A sender
    missing from it has agreed on no deadline, so whatever it delivers counts as late.
    """
    with_day = files.select("feed", "source_code", "folder_date", "landed_at", parse_iso_date("folder_date").alias("data_date"))
    dated = with_day.where(F.col("data_date").isNotNull())
    first = dated.groupBy("feed", "source_code", "data_date").agg(F.min("landed_at").alias("first_landed_at"))
    days = sender_calendar(dated).join(first, ["feed", "source_code", "data_date"], "left")
    registry = F.broadcast(sources.select("source_code", "time_zone", "deadline_hour"))
    next_day = F.date_add("data_date", 1)
    deadline = F.make_timestamp(
        F.year(next_day), F.month(next_day), F.dayofmonth(next_day), F.col("deadline_hour"), F.lit(0), F.lit(0), F.col("time_zone")
    )
    status = (
        F.when(F.col("first_landed_at").isNull(), F.lit("missing"))
        .when(F.col("first_landed_at") <= deadline, F.lit("on_time"))
        .otherwise(F.lit("late"))
    )
    calendar_rows = days.join(registry, "source_code", "left").select(
        "feed",
        "source_code",
        F.date_format("data_date", "yyyy-MM-dd").alias("folder_date"),
        "data_date",
        "first_landed_at",
        status.alias("status"),
    )
    misnamed = (
        with_day.where(F.col("data_date").isNull())
        .groupBy("feed", "source_code", "folder_date")
        .agg(F.min("landed_at").alias("first_landed_at"))
        .select(
            "feed",
            "source_code",
            "folder_date",
            F.lit(None).cast("date").alias("data_date"),
            "first_landed_at",
            F.lit("misnamed").alias("status"),
        )
    )
    return calendar_rows.unionByName(misnamed)


def gate_deliveries(files: DataFrame, manifest: DataFrame, headers: DataFrame, volume: DataFrame) -> DataFrame:
    """Admit a delivery only if its manifest, every file header and its day's volume passed.

    ``reasons`` lists the failing checks among manifest, headers, volume, in that order.
    """
    deliveries = files.select(*DELIVERY_KEY, "file_id")
    header_ok = (
        deliveries.join(headers.select("file_id", "passed"), "file_id", "left")
        .groupBy(*DELIVERY_KEY)
        .agg(F.bool_and(F.coalesce("passed", F.lit(False))).alias("headers_ok"))
    )
    manifest_ok = manifest.select(*DELIVERY_KEY, F.col("passed").alias("manifest_ok"))
    volume_ok = volume.select("feed", "source_code", F.col("data_date").alias("_day"), F.col("passed").alias("volume_ok"))
    verdicts = (
        header_ok.join(manifest_ok, list(DELIVERY_KEY), "left")
        .withColumn("_day", parse_iso_date("folder_date"))
        .join(volume_ok, ["feed", "source_code", "_day"], "left")
    )
    flags = {
        "manifest": F.coalesce("manifest_ok", F.lit(False)),
        "headers": F.coalesce("headers_ok", F.lit(False)),
        "volume": F.coalesce("volume_ok", F.lit(False)),
    }
    reasons = F.filter(
        F.array(*[F.when(~flags[name], F.lit(name)) for name in GATE_CHECKS]), lambda r: r.isNotNull()
    )
    accepted = reduce(lambda a, b: a & b, flags.values())
    return verdicts.select(*DELIVERY_KEY, accepted.alias("accepted"), reasons.alias("reasons"))


def quarantine_report(gate: DataFrame, files: DataFrame, line_stats: DataFrame) -> DataFrame:
    """Rejected deliveries with their reasons, file count and line count."""
    sizes = (
        files.join(line_stats.select("file_id", "lines"), "file_id", "left")
        .groupBy(*DELIVERY_KEY)
        .agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"))
    )
    return gate.where(~F.col("accepted")).join(sizes, list(DELIVERY_KEY), "left").select(
        *DELIVERY_KEY, "reasons", F.col("files").cast("long"), "lines"
    )


def file_verdicts(files: DataFrame, gate: DataFrame) -> DataFrame:
    """Per file_id: whether its delivery was accepted, and the delivery's reasons."""
    return files.select("file_id", *DELIVERY_KEY).join(gate, list(DELIVERY_KEY), "left").select(
        "file_id", F.coalesce("accepted", F.lit(False)).alias("accepted"), "reasons"
    )


def split_rows(rows: DataFrame, verdicts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(admitted, quarantined) rows: every row lands in exactly one; unknown files are quarantined.

    The verdicts, one short row per file, are sent to the rows, which stay where they are.
    """
    tagged = rows.join(F.broadcast(verdicts), "file_id", "left")
    admitted = tagged.where(F.coalesce("accepted", F.lit(False))).drop("accepted", "reasons")
    quarantined = tagged.where(~F.coalesce("accepted", F.lit(False))).withColumn(
        "reasons", F.coalesce("reasons", F.array(F.lit("unknown_file")))
    ).drop("accepted")
    return admitted, quarantined


def sender_scorecard(gate: DataFrame, sla: DataFrame, contract: DataFrame, files: DataFrame) -> DataFrame:
    """Monthly delivery scorecard per feed and sender: deliveries, accepted, late, missing, violations."""

    def month(c: str) -> Column:
        return F.trunc(F.col(c), "month")

    calendar = sla.where(F.col("data_date").isNotNull()).groupBy("feed", "source_code", month("data_date").alias("month")).agg(
        F.count_if(F.col("status") == "late").alias("late"), F.count_if(F.col("status") == "missing").alias("missing")
    )
    gated = (
        gate.withColumn("_day", parse_iso_date("folder_date"))
        .where(F.col("_day").isNotNull())
        .groupBy("feed", "source_code", month("_day").alias("month"))
        .agg(F.count(F.lit(1)).alias("deliveries"), F.count_if("accepted").alias("accepted"))
    )
    per_file = contract.groupBy("file_id").agg(F.sum("violations").alias("violations"))
    violations = (
        files.select("file_id", "feed", "source_code", parse_iso_date("folder_date").alias("_day"))
        .where(F.col("_day").isNotNull())
        .join(per_file, "file_id", "inner")
        .groupBy("feed", "source_code", month("_day").alias("month"))
        .agg(F.sum("violations").alias("violations"))
    )
    keys = ["feed", "source_code", "month"]
    out = calendar.join(gated, keys, "left").join(violations, keys, "left")
    return out.select(
        *keys,
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("deliveries", "accepted", "late", "missing", "violations")],
    )
