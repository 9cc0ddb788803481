"""Credentials in texts: known forms, and strings that only a random source would write.

Candidates are long runs of letters and digits. A battery of tests compares each with a
random string in its encoding: letters used evenly (chi-squared), no drift from one
character to the next (serial correlation), and many changes between digits, small and
capital letters (runs). The last gives the probability that ordinary text looks like that;
how small it must be is set for each length so that few finds are false. A string that fails
as a whole is tested again without its prefix, as in ``sk-...``.

Everything is a column expression; texts are read once and no row leaves its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.session import materialize

#: Known forms, in the order in which spans with the same start are listed.
ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "random")

_RUN = "[A-Za-z0-9+/_-]"
#: Whole runs of 16 characters or more with both a letter and a digit.
CANDIDATE = rf"(?<!{_RUN})(?={_RUN}{{16}})(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z]){_RUN}++"
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"
#: Encodings that use fewer symbols than base64, the smallest first.
_ENCODINGS = {"[0-9a-f]+|[0-9A-F]+": 16, "[a-z2-7]+|[A-Z2-7]+": 32, "[a-z0-9]+|[A-Z0-9]+": 36, "[A-Za-z0-9]+": 62}
#: How often neighbours differ in kind in ordinary names, at most.
ORDINARY_CHANGES = 0.15
#: Standard deviations from randomness that the chi-squared and serial tests accept.
ACCEPTED = 3.5
#: Evidence (-ln p) is counted in whole steps up to here.
MOST_EVIDENCE = 200


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_share: float = 0.01) -> DataFrame:
    """Find credentials in every whole text.

    Returns one row per row of ``docs``: ``doc_id`` and ``spans``, an array of ``start``,
    ``kind_no`` (place in ``KINDS``) and ``end`` in order; positions count characters, the end
    is exclusive. Known forms are always listed; random strings are added where they touch
    none of them, so that about ``false_share`` of them are ordinary text. Null and empty
    texts have no spans; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    tested = materialize(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
        .select("doc_id", F.concat(_known(0, ASSIGNED, 2, 8), _known(1, ACCESS), _known(2, HEX)).alias("known"), _spans(CANDIDATE).alias("runs"))
        .withColumn("runs", F.filter("runs", lambda r: ~F.exists("known", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"]))))
        .withColumn("runs", F.transform("runs", lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end"), _length_class(r).alias("length"), _evidence(r["match"]).alias("evidence")))),
        "tested",
    )
    needed = _needed(tested, false_share)
    least = F.lit(MOST_EVIDENCE + 1)
    accepted = lambda r: r["evidence"] >= _chosen(r["length"], needed, least)
    random = F.transform(F.filter("runs", accepted), lambda r: F.struct(r["start"].alias("start"), F.lit(3).alias("kind_no"), r["end"].alias("end")))
    return tested.select("doc_id", F.array_sort(F.concat("known", random)).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined with commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind_no"]), s["start"], s["end"])), ",")


def _spans(pattern: str, group: int = 0) -> Column:
    """All matches in ``text`` with their positions, leftmost first and without overlap.

    The text between matches gives their places: each starts where all before it ends.
    """
    find = lambda g: F.regexp_extract_all("text", F.lit(pattern), F.lit(g))
    kind = "array<struct<start:int,end:int,match:string>>"
    step = lambda done, x: F.struct(
        (done["at"] + F.length(x["gap"]) + F.length(x["whole"])).alias("at"),
        F.concat(done["out"], F.array(F.struct((done["at"] + F.length(x["gap"])).alias("start"), (done["at"] + F.length(x["gap"]) + F.length(x["whole"])).alias("end"), x["match"].alias("match")))).cast(kind).alias("out"),
    )
    parts = F.zip_with(F.arrays_zip(find(0).alias("whole"), find(group).alias("match")), F.split("text", pattern, -1), lambda m, gap: F.struct(m["whole"].alias("whole"), m["match"].alias("match"), gap.alias("gap")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("out"))
    found = F.aggregate(F.filter(parts, lambda x: x["whole"].isNotNull()), start, step, lambda done: done["out"])
    return F.when(F.col("text").rlike(pattern), found).otherwise(F.array().cast(kind))


def _known(kind_no: int, pattern: str, group: int = 0, least: int = 0) -> Column:
    long_enough = F.filter(_spans(pattern, group), lambda s: F.length(s["match"]) >= least)
    return F.transform(long_enough, lambda s: F.struct(s["start"].alias("start"), F.lit(kind_no).alias("kind_no"), s["end"].alias("end")))


def _length_class(run: Column) -> Column:
    return F.floor(F.log2(run["end"] - run["start"])).cast("int")


def _evidence(run: Column) -> Column:
    """Whole steps of -ln p that the string is no ordinary text; 0 if it is not random either."""
    body = F.regexp_extract(run, "[^_-]*$", 0)
    prefixed = (F.length(body) >= 16) & (F.length(body) < F.length(run))
    return F.when(_random(run), _changes(run)).when(prefixed & _random(body), _changes(body)).otherwise(0)


def _random(run: Column) -> Column:
    """Whether the symbols are as even and as independent as in a random string of that encoding."""
    n = F.length(run).cast("double")
    letters = F.lit(64)
    for pattern, size in reversed(_ENCODINGS.items()):
        letters = F.when(run.rlike(f"^({pattern})$"), size).otherwise(letters)
    symbols = F.filter(F.split(run, ""), lambda c: c != "")
    squares = F.aggregate(F.array_distinct(symbols), F.lit(0.0), lambda total, c: total + F.pow(n - F.length(F.replace(run, c, F.lit(""))), F.lit(2.0)))
    uniform = (letters / n * squares - n - (letters - 1)) / F.sqrt((letters - 1) * 2.0)

    places = F.transform(symbols, lambda c: F.instr(F.lit(_ALPHABET), c).cast("double"))
    mean = F.aggregate(places, F.lit(0.0), lambda total, x: total + x) / n
    apart = lambda values: F.aggregate(values, F.lit(0.0), lambda total, x: total + x)
    both = F.zip_with(F.slice(places, 1, F.size(places) - 1), F.slice(places, 2, F.size(places) - 1), lambda x, y: (x - mean) * (y - mean))
    spread = apart(F.transform(places, lambda x: (x - mean) * (x - mean)))
    serial = F.when(spread > 0, F.abs(apart(both) / spread) * F.sqrt(n)).otherwise(float("inf"))
    return (uniform <= ACCEPTED) & (serial <= ACCEPTED)


def _changes(run: Column) -> Column:
    """Whole steps of -ln p that ordinary text changes as often between digits, small and capital letters."""
    n = F.length(run).cast("double")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(run, "[a-z]++", "a"), "[A-Z]++", "A"), "[0-9]++", "0")
    changes = F.least((F.length(kinds) - 1) / (n - 1), F.lit(0.999))
    ordinary = ORDINARY_CHANGES
    # Chernoff's bound on as many changes among independent neighbours.
    gain = (n - 1) * (changes * F.log(changes / ordinary) + (1 - changes) * F.log((1 - changes) / (1 - ordinary)))
    return F.when(changes > ordinary, F.least(F.floor(gain), F.lit(MOST_EVIDENCE))).otherwise(0).cast("int")


def _needed(tested: DataFrame, false_share: float) -> dict[int, int]:
    """For each class of lengths, the least evidence at which few enough finds are false.

    Of all candidates of a class, ordinary ones reach evidence ``e`` with probability
    ``exp(-e)``; that number is held against the finds (Benjamini and Hochberg).
    """
    counts = tested.select(F.explode("runs").alias("run")).groupBy("run.length", "run.evidence").count()
    above = Window.partitionBy("length").orderBy(F.desc("evidence"))
    enough = (F.sum("count").over(Window.partitionBy("length")) * F.exp(-F.col("evidence"))) <= false_share * F.sum("count").over(above)
    # One row per power of two of the length.
    return {r[0]: r[1] for r in counts.withColumn("enough", enough).where("enough").groupBy("length").agg(F.min("evidence")).collect()}


def _chosen(length: Column, needed: dict[int, int], otherwise: Column) -> Column:
    out = otherwise
    for size, least in needed.items():
        out = F.when(length == size, least).otherwise(out)
    return out
