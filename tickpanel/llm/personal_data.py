"""Find and redact personal data: e-mail and IP addresses, payment cards and phone numbers.

Strict patterns with checks find what is certain. Looser patterns propose further spans, which boosted trees judge by their format
and context: a number laid out like a phone number is one, with or without its plus sign. The trees learn from
the certain spans of the corpus itself, without seeing the marks by which these are certain. The threshold is set on
all documents held out from the fit. Trees become one SQL expression, so documents are read and judged in one pass.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpanel.llm.storage import documents, stored

# Runs are possessive and start where no run goes on, so that long texts take linear time.
_RUN_START = r"(?:(?<![A-Za-z0-9._%+-])|\G)"
STRICT = {
    "email": _RUN_START + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "address": _RUN_START + r"[A-Za-z0-9._%+-]++ ?(?:@|[(\[](?:at|AT)[)\]]) ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[](?:dot|DOT)[)\]]) ?[A-Za-z0-9-]++)*+",
    "number": r"(?<![0-9])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,}+",
}
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
_DIGITS = "regexp_replace(x.found, '[^0-9]', '')"
_CHECKS = {
    "email": "true",
    "ip": rf"x.found rlike r'^{_PART}(?:\.{_PART}){{3}}$'",
    "card": f"""case when length({_DIGITS}) between 16 and 19 then aggregate(sequence(1, length({_DIGITS})), 0, (s, i) -> s +
        element_at(if(i % 2 = 1, array(0,1,2,3,4,5,6,7,8,9), array(0,2,4,6,8,1,3,5,7,9)), int(substr({_DIGITS}, -i, 1)) + 1)) % 10 = 0 else false end""",
    "phone": f"length({_DIGITS}) between 8 and 15",
}
#: What the trees see of a proposed span x.
FEATURES = {
    "is_address": "int(x.kind = 'address')",
    "digits": f"length({_DIGITS})",
    "length": "length(x.found)",
    "groups": "size(split(x.found, '[^A-Za-z0-9]+'))",
    "brackets": "int(contains(x.found, '(') or contains(x.found, '['))",
    "dots": "length(x.found) - length(replace(x.found, '.', ''))",
    "first_group": "length(regexp_extract(x.found, '[0-9]+', 0))",
    "after_word": "int(x.before rlike '[A-Za-z0-9_]$')",
    "after_sign": "int(x.before rlike '[=:\"\\'/#$%&*-]$')",
    "announced": "int(x.before rlike '(?i)(?:phone|tel|fax|call|mobile|mail|contact|card|visa|ip)[ .:]*$')",
}
#: Documents with certain spans, and with uncertain ones, that the trees learn from, about; picked by a hash of their text.
SAMPLE_DOCS = 20_000
#: Share of the proposed spans over the threshold that have to be certain ones, on held-out documents.
PRECISION = 0.95


def _matches(kind: str, pattern: str, text: str = "text") -> str:
    """SQL: all matches of a pattern as array<struct<kind, start, end, found, before>>, with places in characters."""
    none = "cast(array() as array<struct<kind:string,start:int,end:int,found:string,before:string>>)"
    return f"""if({text} rlike r"{pattern}", aggregate(zip_with(split({text}, r"{pattern}", -1), regexp_extract_all({text}, r"{pattern}", 0), (gap, found) -> struct(gap, found)),
        struct(0 as at, {none} as spans),
        (a, m) -> if(m.found is null, a, struct(a.at + length(m.gap) + length(m.found) as at, concat(a.spans, array(struct('{kind}' as kind, a.at + length(m.gap) as start,
            a.at + length(m.gap) + length(m.found) as end, m.found as found, right(m.gap, 20) as before))) as spans))).spans, {none})"""


def _proposed(docs: DataFrame, text: Column, strict: str, loose: str) -> DataFrame:
    """Add the certain spans and the proposed ones, each with ``certain``: whether it overlaps a certain one."""
    checked = [f"filter({_matches(k, p, '`text of spans`')}, x -> {_CHECKS[k]})" for k, p in STRICT.items()]
    out = docs.withColumn("text of spans", F.coalesce(text, F.lit("")))
    out = out.withColumn(strict, F.expr(f"transform(concat({', '.join(checked)}), x -> struct(x.kind, x.start, x.end))"))
    proposals = f"concat({', '.join(_matches(k, p, '`text of spans`') for k, p in LOOSE.items())})"
    return out.withColumn(loose, F.expr(f"transform({proposals}, x -> struct(x.kind, x.start, x.end, x.found, x.before, exists(`{strict}`, b -> x.start < b.end and b.start < x.end) as certain))")).drop("text of spans")


def _tree_sql(lines: list[str], features: list[str]) -> str:
    """SQL of the tree whose printed lines come next; takes them off the list."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return f"{line.split(':')[1].strip()}D"
    feature, limit = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    yes = _tree_sql(lines, features)
    lines.pop(0)
    return f"if({features[int(feature)]} <= {limit}D, {yes}, {_tree_sql(lines, features)})"


def fit_spans(docs: DataFrame, text_col: str = "text", sample_docs: int = SAMPLE_DOCS, precision: float = PRECISION) -> str:
    """SQL condition on a proposed span x: whether to redact it. Without proposed spans of both kinds, certain or not, none is."""
    spans = _proposed(docs.select(F.col(text_col).alias("text")), F.col("text"), "strict", "loose").select(
        (F.pmod(F.hash("text"), F.lit(3)) == 0).alias("held_out"), F.xxhash64("text").alias("doc"), F.explode("loose").alias("x"))
    rows = stored(spans.select("held_out", "doc", F.col("x.certain").cast("double").alias("label"), *[F.expr(sql).cast("double").alias(name) for name, sql in FEATURES.items()]), "proposed-spans")
    known = {(r["held_out"], r["label"]): r["docs"] for r in rows.groupBy("held_out", "label").agg(F.approx_count_distinct("doc").alias("docs")).collect()}
    if len(known) < 4:
        return "false"
    share = F.when(F.col("label") == 1, min(1.0, sample_docs / known[False, 1.0])).otherwise(min(1.0, sample_docs / known[False, 0.0]))
    sample = rows.where(~F.col("held_out") & (F.pmod("doc", F.lit(1_000_000)) < share * 1_000_000))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = GBTClassifier(labelCol="label", maxIter=15, maxDepth=3, stepSize=0.3, seed=7).fit(vectors.transform(sample))
    trees = [part.split("\n")[1:] for part in re.split(r"\n  Tree \d+", model.toDebugString)[1:]]
    score = " + ".join(f"{w}D * {_tree_sql(lines, [f'double({sql})' for sql in FEATURES.values()])}" for w, lines in zip(model.treeWeights, trees, strict=True))
    named = {name: f"double({sql})" for name, sql in FEATURES.items()}
    on_rows = reduce(lambda s, f: s.replace(f[1], f[0]), named.items(), score)
    curve = (rows.where("held_out").groupBy(F.round(F.expr(on_rows), 2).alias("s")).agg(F.count("*").alias("n"), F.sum("label").alias("good")).orderBy(F.desc("s")).collect())
    threshold, n, good = None, 0, 0.0
    for r in curve:  # a row for each hundredth of the score
        n, good = n + r["n"], good + r["good"]
        threshold = r["s"] if good >= precision * n else threshold
    return "false" if threshold is None else f"({score}) >= {threshold - 0.005}D"


def with_personal_data(docs: DataFrame, accept: str, text_col: str = "text", certain: str = "certain_spans", spans: str = "all_spans") -> DataFrame:
    """Add two columns of array<struct<kind, start, end>>, in order of kind and start; ends are exclusive, null texts have none.

    ``certain`` holds what the strict patterns find, ``spans`` also the proposed spans that ``accept`` (from ``fit_spans``)
    lets pass. All other columns stay as they are.
    """
    more = f"transform(filter(`loose spans`, x -> not x.certain and {accept}), x -> struct(if(x.kind = 'address', 'email', if(length({_DIGITS}) > 15, 'card', 'phone')) as kind, x.start, x.end))"
    order = "array_sort(concat(`{0}`, {1}), (a, b) -> int(sign(1e12D * (locate(a.kind, 'email ip card phone') - locate(b.kind, 'email ip card phone')) + a.start - b.start)))"
    return (_proposed(docs, F.col(text_col), certain, "loose spans").withColumn(spans, F.expr(order.format(certain, more))).drop("loose spans"))


def redacted(text: str, spans: str) -> Column:
    """The text with its spans (array<struct<kind, start, end>>) replaced by their kind in brackets; overlapping ones become one. Null stays null."""
    return F.expr(f"""case when size(`{spans}`) > 0 then array_join(aggregate(array_sort(`{spans}`, (a, b) -> a.start - b.start), struct(0 as at, cast(array() as array<string>) as parts),
        (a, s) -> if(s.end <= a.at, a, struct(s.end as at, if(s.start < a.at, a.parts, concat(a.parts, array(substr(`{text}`, a.at + 1, s.start - a.at), concat('[', upper(s.kind), ']')))) as parts)),
        a -> concat(a.parts, array(substr(`{text}`, a.at + 1)))), '') else `{text}` end""")


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: certain spans counted by kind and as a checksum, and the list of all spans."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = with_personal_data(docs, fit_spans(docs))
    count = lambda kind: F.size(F.filter("certain_spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in STRICT], F.sha2(_listed("certain_spans"), 256).alias("base_sha256"), _listed("all_spans").alias("spans"))
