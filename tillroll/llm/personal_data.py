"""Search for personal data and credentials in texts.

Fixed formats are found by patterns and checks: e-mail addresses, IP addresses, card
numbers (Luhn) and phone numbers. For what has no fixed format, generators propose
every long number and every long string with a digit. Boosted trees score these
candidates by format and context. They learn from the candidates that the patterns
confirm or that follow a name such as `token =`; the names themselves are not among
the features, so the same kind of string is found without them. The score from
which a span is redacted is calibrated for each kind on all candidates that the trees
have not learned from. Candidates that follow such a name are redacted at any score.

Everything runs as column expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillroll.session import ensure_work_dir

#: Formats in order of rank. They match the same as the plain patterns
#:   [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#:   [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#:   [0-9]([\x20-]?[0-9])+
#:   \+[0-9][\x20().0-9-]+[0-9]
#: but possessive, and only tried where a run of characters begins or the last match
#: ended, so that very long runs take neither quadratic time nor deep recursion.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Generators of candidates without a fixed format.
CANDIDATES = {
    "number": r"(?<![0-9])[0-9](?:[\x20().-]{0,2}[0-9]){6,}+",
    "secret": r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9])[A-Za-z0-9_+/=-]{12,}+",
}
CREDENTIAL_NAME = r"(?i)(?:token|key|secret|password|passwd|pwd)\W{0,6}$"
CONTEXT_CHARS = 16
#: Candidates that the trees learn from, at most about so many.
TRAINING_CANDIDATES = 20_000
PRECISION = 0.98

_SPAN = "array<struct<kind:string,start:int,end:int,value:string,before:string>>"


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Leftmost, non-overlapping matches with their places in code points.

    The text between the matches and the matches themselves are added up in turn."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("value"))

    def add(at: Column, pair: Column) -> Column:
        start = at["end"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["value"].alias("value"), F.right(pair["gap"], F.lit(CONTEXT_CHARS)).alias("before"))
        return F.struct(end.alias("end"), F.concat(at["spans"], F.array(span)).alias("spans"))

    return F.aggregate(pairs, F.struct(F.lit(0).alias("end"), F.array().cast(_SPAN).alias("spans")), add)["spans"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    digits = F.split(F.reverse(value), "")
    weighed = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(weighed, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _confirmed(span: Column) -> Column:
    """Whether a match of a format passes its check."""
    value, n = span["value"], F.length(_digits(span["value"]))
    parts = F.forall(F.split(value, r"\."), lambda part: F.regexp_like(part, F.lit(r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")))
    return (
        F.when(span["kind"] == "email", True)
        .when(span["kind"] == "ip", parts)
        .when(span["kind"] == "card", n.between(14, 19) & _luhn(_digits(value)))
        .otherwise(n.between(10, 15))
    )


def _in_order(spans: Column) -> Column:
    """Spans by start, then by rank of their kind."""
    ranks = F.create_map(*[x for i, k in enumerate([*FORMATS, *CANDIDATES]) for x in (F.lit(k), F.lit(i))])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), ranks[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.array_sort(keyed)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_spans(docs: DataFrame) -> DataFrame:
    """doc_id, a row number, `base` (confirmed spans) and `candidates` of every row."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    none = F.array().cast(_SPAN)
    digit = F.col("digit")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumn("digit", F.regexp_like("text", F.lit("[0-9]")))
    email = F.when(F.contains("text", F.lit("@")), _matches(F.col("text"), "email", FORMATS["email"])).otherwise(none)
    others = [_matches(F.col("text"), kind, FORMATS[kind]) for kind in ("ip", "card", "phone")]
    wide = [_matches(F.col("text"), kind, pattern) for kind, pattern in CANDIDATES.items()]
    found = rows.select(
        "doc_id",
        F.concat(email, F.when(digit, F.concat(*others)).otherwise(none)).alias("matched"),
        F.when(digit, F.concat(*wide)).otherwise(none).alias("candidates"),
    )
    return found.select("doc_id", F.monotonically_increasing_id().alias("row"), F.filter("matched", _confirmed).alias("base"), "candidates")


def _features(candidates: DataFrame) -> DataFrame:
    value, before = F.col("span.value"), F.col("span.before")
    n = F.length(value)
    share = lambda kept: F.length(F.regexp_replace(value, f"[^{kept}]", "")) / n
    columns = {
        "f_length": n,
        "f_digits": share("0-9"),
        "f_hex": share("0-9a-f"),
        "f_upper": share("A-Z"),
        "f_marks": share("^A-Za-z0-9"),
        "f_groups": F.size(F.split(value, "[^0-9]+")),
        "f_quoted": F.regexp_like(before, F.lit("[\"'`]$")).cast("int"),
        "f_assigned": F.regexp_like(before, F.lit(r"[=:]\W{0,3}$")).cast("int"),
        "f_plus": F.regexp_like(before, F.lit(r"\+\W{0,2}$")).cast("int"),
        "f_secret": (F.col("span.kind") == "secret").cast("int"),
    }
    out = candidates.withColumns({k: v.cast("double") for k, v in columns.items()})
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(out)


def least_scores(counts: list[Row]) -> dict[str, int]:
    """The lowest score of each kind from which on PRECISION of its candidates are known,
    from rows (kind, score, n, right). Kinds that never reach it are left out."""
    least, seen = {}, {}
    for row in sorted(counts, key=lambda row: -row.score):
        n, right = seen.get(row.kind, (0, 0.0))
        n, right = seen[row.kind] = n + row.n, right + row.right
        if right >= PRECISION * n:
            least[row.kind] = row.score
    return least


def select_candidates(candidates: DataFrame) -> DataFrame:
    """The candidates (row, span, known, named) that are named or that the trees select.
    If all or none are known, there is nothing to learn from, and only the named ones are."""
    named = candidates.where("named").select("row", "span")
    total = candidates.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("known").cast("int")).alias("known")).first()
    if not total.known or total.known == total.n:
        return named
    share = min(0.7, TRAINING_CANDIDATES / total.n)
    learn = F.pmod(F.xxhash64("row", "span.start", "span.kind"), F.lit(1_000_000)) < int(share * 1_000_000)
    ready = _features(candidates).withColumn("label", F.col("known").cast("double")).withColumn("learn", learn)
    sample = ready.where("learn").select("features", "label").coalesce(4).checkpoint()
    if sample.select("label").distinct().count() < 2:
        return named
    model = GBTClassifier(maxIter=10, maxDepth=3, seed=3).fit(sample)
    score = F.floor(vector_to_array("probability")[1] * 100)
    rest = model.transform(ready.where("not learn")).groupBy(F.col("span.kind").alias("kind"), score.alias("score"))
    chosen = F.col("named")
    for kind, least in least_scores(rest.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("right")).collect()).items():
        chosen = chosen | ((F.col("span.kind") == kind) & (score >= least))
    return model.transform(ready).where(chosen).select("row", "span")


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every row's whole text.

    doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the list of these spans) and
    spans (the list of all spans, with the kinds number and secret where a candidate
    that none of these spans overlaps follows a credential's name or is selected by the trees). A list is kind:start:end by start,
    in code points with the end exclusive, comma-joined. Null texts are empty; repeated
    rows each get their row; an empty table gives no rows.
    """
    found = find_spans(docs).checkpoint()
    candidates = found.select("row", "base", F.explode("candidates").alias("span"))
    overlaps = F.exists("base", lambda b: (b["start"] < F.col("span.end")) & (b["end"] > F.col("span.start")))
    named = F.regexp_like("span.before", F.lit(CREDENTIAL_NAME))
    candidates = candidates.select("row", "span", (overlaps | named).alias("known"), named.alias("named"))
    added = select_candidates(candidates).groupBy("row").agg(F.collect_list("span").alias("added"))
    rows = found.join(added, "row", "left").withColumn("added", F.coalesce("added", F.array().cast(_SPAN)))
    free = F.filter("added", lambda a: ~F.exists("base", lambda b: (b["start"] < a["end"]) & (b["end"] > a["start"])))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return rows.select(
        "doc_id",
        *[count(kind) for kind in FORMATS],
        F.sha2(_listed(_in_order(F.col("base"))), 256).alias("base_sha256"),
        _listed(_in_order(F.concat("base", free))).alias("spans"),
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents."""
    ensure_work_dir(spark)
    return personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
