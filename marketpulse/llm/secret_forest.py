"""Credentials in text: candidate strings judged by a random forest.

Any long string with digits or capitals is a candidate, and so is whatever is
assigned to a secret's name; most are order numbers, checksums, plain long words
or references to a value kept elsewhere.  A forest trained on labelled findings tells them
apart by their length, character changes, dictionary words, place and
neighbouring words.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.common import free_name, read_table, staged

# A run of at least 16 characters that holds a digit or two capitals in a row.
RUN = r"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*(?:[0-9]|[A-Z]{2}))[A-Za-z0-9+/_\-]{16,}"
SECRET_WORDS = r"(?i)pass(word|wd|phrase)?|pwd|secret|token|api.?key|access.?key|credential|bearer|private.?key"
# A secret's name with the sign that assigns a value to it, as in code, settings, JSON and addresses.
NAMED = (r"(?<![\w/+\-])[\w./+\-]{0,64}(?i:pass(?:word|wd|phrase)?|pwd|secret|token|api.?key|access.?key|credential"
         r"|private.?key)[\w\-]{0,32}[\"'\\\]]{0,3}[ \t]{0,8}(?:=>|:=|[=:](?!=))[ \t]{0,8}")
# The value: all between quotes, or else up to a space or the next name, without closing punctuation.
VALUE = (r"(?:\\\"(?=[^\"\\])|[\"'])?((?<=\\\")[^\"\\\n]+|(?<=\")(?!\")[^\"\\\n]*(?:\\.[^\"\\\n]*){0,200}(?=\")|(?<=')[^'\n]+(?=')"
         r"|(?=[^\s\p{L}\p{N}]{0,64}[\p{L}\p{N}])[^\s\"'&,;][^\s&,;]*(?:[&,;](?!\s|$|[\"']?[\w\-]{1,64}[\"']?[=:])[^\s&,;]*){0,200}"
         r"(?<![.,:)\]}>\"']))")
CANDIDATE = f"{NAMED}{VALUE}|{RUN}"
OTHER_WORDS = r"(?i)order|invoice|card|phone|sha\d*|md5|commit|checksum|digest|uuid|guid|isbn|version|example|dummy"
CONFIG_PATH = r"(?i)\.env|config|settings|secret|deploy|\.(ya?ml|json|ini|properties|tf)$"
TEST_PATH = r"(?i)test|mock|fixture|sample|example|docs?/"
# Formats that issuers give their keys.
KEY_FORMATS = r"^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}|^xox[abpr]-|^sk_live_|^AIza[A-Za-z0-9_\-]{35}$"
FEATURES = ["length", "digits", "capitals", "hexadecimal", "changes", "variety", "dictionary", "config_path",
            "test_path", "secret_word", "other_word", "assigned"]


def candidates(docs: DataFrame, key: str, text: str, path: str) -> DataFrame:
    """Every candidate of every text with the words around it: ``key``, ``value``, ``before``, ``after``, ``path``."""
    rows = docs.select(F.col(key).alias("key"), F.col(path).cast("string").alias("path"), F.col(text).alias("text"))
    # The pieces between the matches are the surroundings: match i stands between pieces i and i + 1.
    parts = (rows.where(F.col("text").rlike(CANDIDATE))
             .select("key", "path", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("match"),
                     F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(1)).alias("named"),
                     F.split("text", CANDIDATE).alias("left"))
             .withColumn("right", F.slice("left", F.lit(2), F.size("left"))))
    earlier = F.regexp_extract(F.expr("right(left, 200)"), r"(?:\S+\s+){0,2}\S*$", 0)
    return (parts.select("key", "path", F.inline(F.arrays_zip("match", "named", "left", "right"))).where("match is not null")
            .select("key", "path", F.when(F.col("named") == "", F.col("match")).otherwise(F.col("named")).alias("value"),
                    F.when(F.col("named") == "", earlier)
                    .otherwise(F.expr("left(match, length(match) - length(named))")).alias("before"),
                    F.regexp_extract(F.expr("left(right, 200)"), r"^\S*\s+(\S+)", 1).alias("after")))


def share(pattern: str) -> Column:
    """Share of the value's characters that match."""
    return F.length(F.regexp_replace("value", f"[^{pattern}]", "")) / F.length("value")


def with_features(found: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Adds the forest's features; ``dictionary`` has a column ``word``."""
    runs = (found.select("value").distinct()
            .select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0))).alias("word")))
    covered = (runs.join(dictionary.select(F.lower("word").alias("word")).distinct(), "word")
               .groupBy("value").agg(F.sum(F.length("word")).alias("covered")))

    def flag(where: Column, pattern: str) -> Column:
        return F.coalesce(where.rlike(pattern), F.lit(False)).cast("int")

    around = F.concat_ws(" ", "before", "after")
    return (found.join(covered, "value", "left")
            .withColumn("length", F.length("value")).withColumn("digits", share("0-9"))
            .withColumn("capitals", share("A-Z")).withColumn("hexadecimal", flag(F.col("value"), "^[0-9a-f]+$"))
            .withColumn("changes", F.size(F.regexp_extract_all(
                "value", F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"), F.lit(0))) / F.length("value"))
            .withColumn("variety", F.size(F.array_distinct(F.split("value", ""))) / F.length("value"))
            .withColumn("dictionary", F.coalesce(F.col("covered") / F.length("value"), F.lit(0.0)))
            .withColumn("config_path", flag(F.col("path"), CONFIG_PATH))
            .withColumn("test_path", flag(F.col("path"), TEST_PATH))
            .withColumn("secret_word", flag(around, SECRET_WORDS)).withColumn("other_word", flag(around, OTHER_WORDS))
            .withColumn("assigned", flag(F.col("before"), r"[=:]>?\s*\\?[\"']?$")).drop("covered"))


def label_clear_findings(found: DataFrame) -> DataFrame:
    """Findings that need no judgement: ``label`` 1 for issued key formats and values assigned
    to a secret's name, 0 for plain numbers, identifiers in UUID form, strings without digits and
    references to a value kept elsewhere; the others are left out, also plain ones that stand in
    quotes behind a secret's name."""
    held = (F.col("secret_word") == 1) & (F.col("assigned") == 1)
    quoted = held & F.col("before").rlike("[\"']$")
    named = held & (F.col("other_word") == 0) & (F.col("digits") > 0)
    plain = F.col("value").rlike(r"^[0-9\-]+$|^[A-Za-z+/_\-]+$|^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$")
    elsewhere = F.col("value").rlike(r"^\$[({]*\w+|^[A-Za-z_][\w.]*[(\[]|^[A-Za-z_]+(\.[A-Za-z_]+)+$")
    label = (F.when(F.col("value").rlike(KEY_FORMATS), 1.0).when(quoted & plain, None)
             .when(plain | (held & ~quoted & elsewhere), 0.0).when(named, 1.0))
    return found.withColumn("label", label).where("label is not null")


def find_secrets(docs: DataFrame, key: str, text: str, path: str, dictionary: DataFrame,
                 labelled: DataFrame | None = None, training_rows: int = 20_000, trees: int = 20) -> DataFrame:
    """The candidates that the forest takes for secrets.

    ``labelled`` holds judged findings with the features and a ``label`` (1: a
    secret); without it the clear findings of ``docs`` itself serve.  At most
    ``training_rows`` distinct ones train the forest, half of them of each label,
    those with the lowest hash; both labels weigh the same, however rare one is.
    If only one kind is known, there is nothing to tell apart and the known
    secrets are returned.  Returns ``key``, ``value``, ``before`` and
    ``probability``; null and empty texts have no candidates.
    """
    found = staged(with_features(candidates(docs, key, text, path), dictionary), "candidates")
    labelled = label_clear_findings(found) if labelled is None else labelled
    distinct = labelled.select("value", "label", *FEATURES).dropDuplicates(["value", "label"])
    no, yes = (distinct.where(F.col("label") == label).orderBy(F.xxhash64("value"), "value").limit(training_rows // 2)
               for label in (0.0, 1.0))
    sample = staged(no.union(yes), "findings")
    counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    together = VectorAssembler(inputCols=FEATURES, outputCol="features")
    if len(counts) < 2:
        known = label_clear_findings(found).where("label = 1").withColumn("probability", F.lit(1.0))
    else:
        weight = F.when(F.col("label") == 1, counts[0.0] / counts[1.0]).otherwise(1.0)
        forest = (RandomForestClassifier(numTrees=trees, maxDepth=6, seed=1, weightCol="weight")
                  .fit(together.transform(sample.withColumn("weight", weight))))
        known = (forest.transform(together.transform(found))
                 .withColumn("probability", vector_to_array("probability")[1]).where("probability >= 0.5"))
    return known.select(F.col("key").alias(key), "value", "before", "probability")


def redact(docs: DataFrame, key: str, text: str, secrets: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every found secret replaced by ``mark``, the longest first; all rows and columns stay.

    Secrets under 16 characters are replaced where they stand as whole words.
    Rows that share a key, also a null one, are searched for each other's secrets.
    """
    held_key, values = free_name(docs, "secret_key"), free_name(docs, "secret_values")
    held = secrets.groupBy(F.col(key).alias(held_key)).agg(
        F.sort_array(F.collect_set(F.struct(F.length("value").alias("n"), "value")), asc=False)["value"].alias(values))

    def pattern(value: Column) -> Column:
        exact = F.concat(F.lit(r"\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
        return F.when(F.length(value) >= 16, exact).otherwise(
            F.concat(F.lit(r"(?<![\p{L}\p{N}])"), exact, F.lit(r"(?![\p{L}\p{N}])")))

    # One pass for all values, so that none is looked for in the marks of others.
    clean = F.when(F.col(values).isNull(), F.col(text)).otherwise(F.regexp_replace(
        F.col(text), F.array_join(F.transform(values, pattern), "|"), F.lit(mark.replace("\\", r"\\").replace("$", r"\$"))))
    return (docs.join(held, F.col(key).eqNullSafe(F.col(held_key)), "left").withColumn(text, clean).select(docs.columns))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents, shown by a hash and their first characters only: four, or fewer of a short one."""
    found = find_secrets(read_table(spark, root, "documents"), "doc_id", "text", "source",
                         read_table(spark, root, "dictionary"))
    return found.select("doc_id", F.concat(F.expr("left(value, least(4, length(value) div 4))"), F.lit("...")).alias("shown"),
                        F.length("value").cast("bigint").alias("n_chars"), F.sha2("value", 256).alias("value_sha256"),
                        "probability")
