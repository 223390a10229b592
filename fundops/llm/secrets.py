"""Secrets in texts: known forms, and strings that pass for random.

Only DataFrame expressions are used. Known forms are found by pattern. Any other long
string of letters and digits goes through a battery of tests for the alphabet that its
characters suggest:

* chi-squared: are the characters spread evenly, or bunched as in written text?
* runs: do letters, capitals and digits take turns as often as by chance?
* serial correlation: does a character depend on the one before it?

The first gives a p-value under "this is text"; the others must not speak against chance.
Longer strings carry more evidence, so the p-values are judged within classes of length,
by a false-discovery rate over all strings of the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known forms in the order in which spans that start together are listed: pattern, and what a match must have.
KINDS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{8,}$"""),
    "access": (r"AKIA[A-Z0-9]{12,}", None),
    "hex": (r"[0-9a-f]{32,}", None),
}
#: Strings with both letters and digits that are long enough to test.
_CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}"
#: The alphabets' characters in the order of their values.
_ORDER = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_-"
#: How much likelier than by chance two characters of written text agree, as a share of all pairs.
_BUNCHED = 0.04
#: Runs and correlation this many deviations off speak against chance.
_FAR = 3.0
#: Steps of the p-value's logarithm, and the highest step.
_STEP, _TOP = 0.1, 300


def _matches(text: Column, pattern: str) -> Column:
    """Start, end (in characters) and text of each match, from the left without overlap."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<start:int,end:int,text:string>>")
    pairs = F.arrays_zip(found.alias("text"), F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap"))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["text"])
        return F.struct(end.alias("at"), F.array_append(done["all"], F.struct(start.alias("start"), end.alias("end"), x["text"].alias("text"))).alias("all"))

    walked = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("all")), step, lambda done: done["all"])
    return F.when(text.rlike(pattern), walked).otherwise(none)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _deviation(s: Column) -> tuple[Column, Column]:
    """Of a string's characters: the p-value's normal deviate under written text, and the larger of the deviations from chance."""
    n = F.length(s).cast("double")
    size = (
        F.when(s.rlike(r"^([0-9a-f]+|[0-9A-F]+)$"), 16)
        .when(s.rlike(r"^[A-Z2-7]+$"), 32)
        .when(s.rlike(r"^([0-9a-z]+|[0-9A-Z]+)$"), 36)
        .otherwise(64)
        .cast("double")
    )
    letters = F.split(s, "")
    counts = F.transform(F.array_distinct(letters), lambda c: F.pow(n - F.length(F.replace(s, c, F.lit(""))), F.lit(2.0)))
    chi = size / n * _sum(counts) - n
    bunched = _BUNCHED * size * (n - 1)
    text = (chi - (size - 1 + bunched)) / F.sqrt(2 * (size - 1) + 4 * bunched)

    # runs of small letters, capitals and digits; signs count as digits
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(s, "[^A-Za-z]", "0"), "[a-z]", "a"), "[A-Z]", "A")
    runs = F.length(F.regexp_replace(kinds, r"(.)\1+", "$1"))
    digits = F.when(size == 16, 10 / 16).when(size == 32, 6 / 32).when(size == 36, 10 / 36).otherwise(12 / 64)
    turn = 1 - digits * digits - F.when(size < 64, (1 - digits) * (1 - digits)).otherwise(2 * (26 / 64) ** 2)
    turns = (runs - 1 - (n - 1) * turn) / F.sqrt((n - 1) * turn * (1 - turn))

    # letters and digits lie apart in the code table; ranks in the alphabet put them side by side
    ranks = F.transform(letters, lambda c: F.call_function("instr", F.lit(_ORDER), c).cast("double"))
    mean = _sum(ranks) / n
    off = F.transform(ranks, lambda x: x - mean)
    ahead = F.zip_with(F.slice(off, 1, F.size(off) - 1), F.slice(off, 2, F.size(off)), lambda a, b: a * b)
    serial = _sum(ahead) / F.greatest(_sum(F.transform(off, lambda x: x * x)), F.lit(1e-9)) * F.sqrt(n)
    return text, F.greatest(F.abs(turns), F.abs(serial))


def _log_p(z: Column) -> Column:
    """-log10 of the normal lower tail at ``z`` (a close bound for z below 0), in steps."""
    tail = F.when(z >= 0, F.lit(0.0)).otherwise((z * z / 2 + F.log(1 - z * 1.2533)) / 2.302585 + 0.30103)
    return F.least(F.floor(tail / _STEP), F.lit(_TOP)).cast("int")


def _tested(text: Column) -> Column:
    """Candidates with their class of length and the step of their p-value; 0 if chance is ruled out."""

    def judge(x: Column) -> Column:
        against_text, against_chance = _deviation(x["text"])
        step = F.when(against_chance > _FAR, 0).otherwise(_log_p(against_text))
        return F.struct(x["start"].alias("start"), x["end"].alias("end"), F.least(F.floor(F.log2(F.length(x["text"]) / 5.0)), F.lit(8)).cast("int").alias("length"), step.alias("step"))

    return F.transform(_matches(text, _CANDIDATE), judge)


def discovery_limits(texts: DataFrame, text: str, rate: float) -> dict[int, int]:
    """For each class of length, the least step at which at most ``rate`` of the finds are expected to be text.

    The strings are counted by class and step, so only a small table of counts is ever gathered.
    """
    tests = texts.select(F.explode(_tested(F.col(text))).alias("x")).groupBy("x.length", "x.step").count().collect()
    limits = {}
    for length in {r["length"] for r in tests}:
        counts = {r["step"]: r["count"] for r in tests if r["length"] == length}
        total, passed = sum(counts.values()), 0
        for step in sorted(counts, reverse=True):
            passed += counts[step]
            if step and 10 ** (-step * _STEP) <= rate * passed / total:
                limits[length] = step
    return limits


def find_secrets(docs: DataFrame, text: str = "text", rate: float = 0.01) -> DataFrame:
    """``docs`` with a column ``secrets``: spans of ``start``, ``rank``, ``end`` and ``kind``, in order.

    Positions count characters from 0, the end is exclusive. The kinds are those of
    ``KINDS`` and ``random``; a random string that overlaps a known form is left out.
    ``rate`` is the share of false finds to expect among the random strings. A missing or
    empty text has no spans. An existing column ``secrets`` is replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    limits = discovery_limits(docs.select(content.alias("text")), "text", rate)
    known = []
    for rank, (kind, (pattern, needs)) in enumerate(KINDS.items()):
        found = _matches(content, pattern)
        if needs:
            found = F.filter(found, lambda x: x["text"].rlike(needs))
        known.append(F.transform(found, lambda x: _span(x, rank, kind)))
    base = F.concat(*known)
    if not limits:
        return docs.withColumn("secrets", F.array_sort(base))
    allowed = lambda x: reduce(lambda a, b: a | b, [(x["length"] == length) & (x["step"] >= step) for length, step in limits.items()])
    random = F.transform(F.filter(_tested(content), allowed), lambda x: _span(x, len(KINDS), "random"))
    free = lambda known: F.filter(random, lambda x: ~F.exists(known, lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"])))
    return docs.withColumn("secrets", base).withColumn("secrets", F.array_sort(F.concat("secrets", free(F.col("secrets")))))


def _span(x: Column, rank: int, kind: str) -> Column:
    return F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"), F.lit(kind).alias("kind"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each span replaced by a mark; spans that overlap share one."""

    def step(done: Column, x: Column) -> Column:
        fresh = x["start"] >= done["at"]
        gap = F.when(fresh, F.concat(text.substr(done["at"] + 1, x["start"] - done["at"]), F.lit(mark))).otherwise("")
        return F.struct(F.greatest(done["at"], x["end"]).alias("at"), F.concat(done["out"], gap).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, lambda done: F.concat(done["out"], text.substr(done["at"] + 1, F.length(text)))))
