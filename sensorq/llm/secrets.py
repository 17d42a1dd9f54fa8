"""Finding and masking secrets in whole texts with a trigram index.

Each rule is a regular expression. From it follows a Boolean query of trigrams
that a text must contain. An inverted index lists, for each trigram that some
rule asks for, the documents that hold it; intersecting those lists gives the
candidates of a rule, and only they are searched with its expression. A rule
without mandatory trigrams, such as a run of hexadecimal digits, is searched
in every text.

Everything here is built-in Spark SQL. Null texts count as empty, repeated
documents get equal results, and documents with null ids are searched too.
Positions are in code points, ends exclusive.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorq.llm.tables import stored
from sensorq.llm.trigrams import trigram_query
from sensorq.plans.joins import join_small

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""

#: A key runs to its END line. Without one it runs as far as long pieces of base64 follow, with a last
#: piece of any length; line breaks may be escaped, quoted or indented. Possessive, for long keys.
KEY_HEAD = "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
TO_KEY_END = r"(?:(?!-----)[\s\S])*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
CIPHER_LINES = r"(?:\s*+(?:Proc-Type|DEK-Info):[^\r\n]*+)*+"
BETWEEN, BASE64 = r"""[\s"',>#*|+]*+""", r"[A-Za-z0-9+/=\\]"
KEY_PIECES = rf"(?:(?:{BETWEEN}{BASE64}{{20,}}+)++(?:{BETWEEN}{BASE64}++)?+|{BETWEEN}{BASE64}++(?=\s*$))?+"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, and how long a match must be once head is cut off."""

    kind: str
    pattern: str
    head: str = ""
    least: int = 0


BASE_RULES = (
    Rule("assign", ASSIGNMENT + "([A-Za-z0-9+/_.=-]+)", "^" + ASSIGNMENT, 6),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", f"{KEY_HEAD}(?:{TO_KEY_END}|{CIPHER_LINES}{KEY_PIECES})"),
    Rule("code_host", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def _document_key() -> F.Column:
    """Documents that share a key by chance only share candidates, which are verified."""
    return F.xxhash64("doc_id", "text")


def postings(docs: DataFrame, rules=RULES) -> DataFrame:
    """The inverted index: trigram and document, for trigrams that the rules ask for.

    Lists of common trigrams are long, so they stay rows, clustered by trigram
    in files of even size.
    """
    queries = [q for rule in rules if (q := trigram_query(rule.pattern))]
    wanted = sorted({t for query in queries for needed in query for t in needed})
    lowered = docs.select(_document_key().alias("document"), F.lower("text").alias("lowered"))
    present = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in wanted]))
    rows = lowered.select("document", F.explode(present).alias("trigram"))
    return rows.hint("rebalance", "trigram")


def candidates(index: DataFrame, rules=RULES) -> DataFrame:
    """Documents with the kinds of secrets that their trigrams allow."""
    held = index.groupBy("document").agg(F.collect_set("trigram").alias("held"))

    def allowed(query):
        sets = [F.size(F.array_except(F.array(*map(F.lit, needed)), F.col("held"))) == 0 for needed in query]
        return F.array_max(F.array(*sets))

    queries = [(rule.kind, trigram_query(rule.pattern)) for rule in rules]
    kinds = F.array_compact(F.array(*[F.when(allowed(q), F.lit(kind)) for kind, q in queries if q]))
    return held.select("document", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _spans(text: F.Column, rule: Rule, order: int) -> F.Column:
    """(start, order, end, kind) of the rule's leftmost matches that do not overlap."""
    pieces = F.split(text, rule.pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))

    def step(done, pair):
        start = done["at"] + F.length(pair["pieces"])
        end = start + F.coalesce(F.length(pair["matches"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        value = F.regexp_replace(pair["matches"], rule.head, "") if rule.head else pair["matches"]
        counts = pair["matches"].isNotNull() & (F.length(value) >= rule.least)
        return F.struct(end.alias("at"), F.when(counts, F.concat(done["found"], F.array(span))).otherwise(done["found"]).alias("found"))

    none = F.array().cast(SPANS)
    pairs = F.arrays_zip(pieces.alias("pieces"), matches.alias("matches"))
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda done: done["found"])


SPANS = "array<struct<start: int, order: int, end: int, kind: string>>"


def with_spans(docs: DataFrame, rules=RULES, name: str = "spans") -> DataFrame:
    """docs (doc_id, text and others) with all spans of secrets, by start and rule order."""
    index = stored(postings(docs, rules), "trigram-index")
    allowed = stored(candidates(index, rules), "secret-candidates")
    allowed = allowed.select(F.col("document").alias("secret_document"), F.col("kinds").alias("secret_kinds"))
    joined = join_small(docs, allowed, _document_key() == F.col("secret_document"))
    none = F.array().cast(SPANS)
    found = []
    for order, rule in enumerate(rules):
        search = F.col("text").rlike(rule.pattern)
        if trigram_query(rule.pattern):
            search = F.coalesce(F.array_contains("secret_kinds", rule.kind), F.lit(False)) & search
        found.append(F.when(search, _spans(F.col("text"), rule, order)).otherwise(none))
    spans = F.array_sort(F.concat(*found))
    return joined.withColumn(name, spans).drop("secret_document", "secret_kinds")


def span_text(spans: F.Column) -> F.Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of secrets of each base kind, a digest of them, and all spans."""
    found = with_spans(docs.select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["order"] < len(BASE_RULES))
    return found.select(
        "doc_id",
        *[count(rule.kind) for rule in BASE_RULES],
        F.sha2(span_text(base), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )


def masked(text: F.Column, spans: F.Column, mask: str = "[SECRET]") -> F.Column:
    """text with each stretch covered by spans replaced by the mask."""

    def step(done, span):
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        further = F.when(span["start"] >= done["at"], F.concat(done["out"], gap, F.lit(mask))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), further.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)


def without_secrets(docs: DataFrame) -> DataFrame:
    """docs with all secrets in text masked; every document and column stays."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    found = with_spans(rows)
    clean = F.col("row").withField("text", masked(F.col("text"), F.col("spans")))
    return found.select(clean.alias("row")).select("row.*")
