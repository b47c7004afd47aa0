"""License scan: ordered signature rules over whole texts, in Spark expressions only.

A text is reduced to its lower-case words joined by single spaces.  Rules are
tried only where their keyword occurs.  Overlaps are resolved by containment:
a detection inside a longer one is suppressed, and of detections with the same
extent the rule that comes first stays.  Nothing is shuffled, so neither hot
sources nor groups of copies matter.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.license_rules import RULES, parse

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RULE_TYPE = "array<struct<priority:int,label:string,base:boolean,keyword:string,pattern:string>>"
#: Stands before each match while positions are counted; texts in word form hold no control characters.
MARK = "\x01"


def word_form(text: Column) -> Column:
    """Lower-case ASCII letters, digits and non-ASCII runs, joined by single spaces."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.trim(F.regexp_replace(lowered, NOT_WORD, " "))


def spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def places(padded: Column, rule: Column) -> Column:
    """Where the rule matches: first word, last word, and the rule itself."""
    marked = F.regexp_replace(padded, rule["pattern"], F.lit(MARK + "$0"))
    numbered = F.transform(F.split(marked, " "), lambda w, i: F.when(w.startswith(MARK), i - 1))
    found = F.regexp_extract_all(padded, rule["pattern"], F.lit(0))
    return F.zip_with(F.filter(numbered, lambda i: i.isNotNull()), found, lambda start, match: F.struct(
        start.cast("long").alias("first_word"), (-(start + spaces(match))).cast("long").alias("minus_last"),
        rule["priority"].alias("priority"), rule["label"].alias("label"), rule["base"].alias("base")))


def resolve(found: Column) -> Column:
    """Marks every detection that an earlier one covers, in order of start, length and priority."""
    begin = F.struct(F.lit(-1).cast("long").alias("reach"), F.array().cast(
        "array<struct<first_word:bigint,last_word:bigint,label:string,base:boolean,suppressed:boolean>>").alias("out"))
    return F.aggregate(F.array_sort(found), begin, lambda done, d: F.struct(
        F.greatest(done["reach"], -d["minus_last"]).alias("reach"),
        F.array_append(done["out"], F.struct(
            d["first_word"].alias("first_word"), (-d["minus_last"]).alias("last_word"), d["label"].alias("label"),
            d["base"].alias("base"), (done["reach"] >= -d["minus_last"]).alias("suppressed"))).alias("out")),
        lambda done: done["out"])


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: str = RULES) -> DataFrame:
    """License detections of every text: ``doc_id``, ``n_words`` and ``detections``.

    ``detections`` lists word ranges with their label, whether the rule is a
    base phrase, and whether a covering detection suppresses it.  A null or
    empty text has no words and no detections; repeated rows each get a row.
    """
    table = parse(rules)
    keywords = F.array(*[F.lit(k) for k in sorted({r["keyword"] for r in table})])
    rule_list = F.from_json(F.lit(json.dumps(table)), RULE_TYPE)
    words = docs.select(F.col(id_col).alias("doc_id"), word_form(F.col(text_col)).alias("words"))
    gated = words.select("doc_id", "words", F.array_intersect(F.split("words", " "), keywords).alias("keywords"))
    padded = F.concat(F.lit(" "), F.col("words"), F.lit(" "))
    tried = F.filter(rule_list, lambda r: F.array_contains(F.col("keywords"), r["keyword"]))
    found = F.flatten(F.transform(tried, lambda r: places(padded, r)))
    return gated.select(
        "doc_id", F.when(F.col("words") == "", 0).otherwise(spaces(F.col("words")) + 1).cast("long").alias("n_words"),
        F.when(F.size("keywords") > 0, resolve(found)).alias("detections"))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and statements in every document.

    The score is the share of detections that name a specific license, with a
    half for bare phrases: 0 where nothing was found, near 1 for clear notices.
    """
    found = scan(spark.read.parquet(f"{sf_dir}/documents.parquet")).withColumn(
        "detections", F.coalesce("detections", F.array().cast(
            "array<struct<first_word:bigint,last_word:bigint,label:string,base:boolean,suppressed:boolean>>")))
    base = F.filter("detections", lambda d: d["base"])
    kept = F.filter("detections", lambda d: ~d["suppressed"] & ~d["base"])
    starts = F.transform(base, lambda d: d["first_word"])
    labels = F.transform(base, lambda d: d["label"])
    both = F.concat(labels, F.transform(kept, lambda d: d["label"]))

    def listed(names: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(names)), ",")

    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), listed(labels).alias("base_labels"), listed(both).alias("labels"),
        F.when(F.size("detections") == 0, 0.0).otherwise(
            (F.size(kept) + 0.5) / (F.size(kept) + 1.0)).cast("double").alias("score"))
