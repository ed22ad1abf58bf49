"""Secret scan with a random forest that removes false positives.

Every long value in a token with a digit or a run of capitals is a candidate,
and so is every value assigned to a credential word, however short a password is.
Many are harmless: card and phone numbers, addresses, identifiers. A random
forest decides by the candidate's length, its changes between character classes,
how much of it dictionary words cover, where it was found and which words stand
beside it. It is trained on labelled findings.

Everything runs as DataFrame expressions and Spark ML inside the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from torque.llm.workspace import stored

MIN_LENGTH = 12
#: The shortest value assigned to a credential word that counts as one: a PIN.
MIN_ASSIGNED = 4
DICTIONARY_WORDS = 5000
#: Labelled findings of either kind that the forest learns from at most, on average.
MAX_LABELLED = 20_000
#: Words that introduce a credential in code and settings.
CREDENTIAL_WORDS = "pass|pwd|secret|token|key|auth|credential"
#: Formats in which findings count as confirmed: cloud access key ids, and values assigned to a credential word.
CONFIRMED = [r"^AKIA[0-9A-Z]{16}$"]
#: Formats that are never secrets: numbers with separators and e-mail addresses. A password may hold an ``@``.
HARMLESS = [r"^[0-9.:+()/-]+$", r"^[\w.+-]+@[\w-]+(\.[\w-]+)*\.[A-Za-z]{2,}$"]
WEB_ADDRESS = "://"
#: Between the values of a token: the ``@`` after a URL's password, assignments, list items. Padding ``=`` is none.
SEPARATORS = (
    r"""@(?<=://[^/?#@]{1,256}@)|["']?[=:]+>?["'({\[]*(?=[^\s=:"',;&)}\]])|["'],["']?|[,;&?](?=["']?[\w.-]+["']?[=:])"""
)
#: A value assigned to a credential word, which may hold separators itself.
ASSIGNED_VALUE = rf"""(?i)(?:{CREDENTIAL_WORDS})[\w-]*["']?[=:]+["']?([^"',;&]+)"""
#: What stands before such a value, and a URL with a password.
ASSIGNMENT = rf"(?i)({CREDENTIAL_WORDS})[\w-]*[^\w\s]{{0,3}}\s*[=:][^A-Za-z0-9+]*$"
URL_PASSWORD = "://[^/?#@]*:[^/?#@]+@"
FEATURES = [
    "length", "changes", "letters", "distinct_share", "coverage",
    "after_sign", "credential_beside", "place", "word_before",
]
#: Features that are numbers of groups, without an order.
GROUPS = ["place", "word_before"]


def find_candidates(documents: DataFrame) -> DataFrame:
    """``doc_id, source, position, part, token, candidate, before, after``: one row per candidate.

    ``position`` is the token's number in the text, ``part`` the candidate's in
    the token. ``candidate`` is a value without its name and without signs around it.
    """
    split = documents.select("doc_id", "source", F.split("text", r"[\x20\x09-\x0D]+").alias("tokens"))
    token = F.col("tokens")
    named = lambda i: F.concat_ws(" ", F.get(token, i - 2), F.get(token, i - 1)).rlike(ASSIGNMENT)
    wanted = lambda t, i: t.rlike("[0-9]|[A-Z]{6}") | t.rlike(ASSIGNED_VALUE) | t.rlike(URL_PASSWORD) | named(i)
    has_sign = lambda t: F.contains(t, F.lit("=")) | F.contains(t, F.lit(":"))
    # The signs are looked up first, since most short tokens have none near them.
    short = lambda t, i: (has_sign(t) & t.rlike(ASSIGNED_VALUE)) | (
        (has_sign(F.get(token, i - 1)) | has_sign(F.get(token, i - 2))) & named(i)
    )
    is_place = lambda t, i: F.when(F.length(t) >= MIN_LENGTH, wanted(t, i)).when(F.length(t) >= MIN_ASSIGNED, short(t, i))
    places = F.filter(F.transform("tokens", lambda t, i: F.when(is_place(t, i), i)), lambda i: i.isNotNull())
    at = F.col("position")
    beside = lambda k: F.coalesce(F.get(token, at + k), F.lit(""))
    found = split.withColumn("position", F.explode(places)).select(
        "doc_id", "source", "position", beside(0).alias("token"),
        F.concat_ws(" ", beside(-2), beside(-1)).alias("before"), beside(1).alias("after"),
    )
    core = lambda v: F.regexp_extract(v, r"(?s)^[^A-Za-z0-9+]*(.*?)[^A-Za-z0-9+/=]*$", 1)
    longer = lambda values, least: F.filter(F.transform(values, core), lambda v: F.length(v) >= least)
    parts = F.split("token", SEPARATORS)
    after_name = F.when(F.col("before").rlike(ASSIGNMENT), F.slice(parts, 1, 1)).otherwise(F.array().cast("array<string>"))
    assigned = F.concat(F.regexp_extract_all("token", F.lit(ASSIGNED_VALUE), F.lit(1)), after_name)
    values = F.array_distinct(F.concat(longer(parts, MIN_LENGTH), longer(assigned, MIN_ASSIGNED)))
    return found.select("*", F.posexplode(values).alias("part", "candidate"))


def common_words(documents: DataFrame, limit: int = DICTIONARY_WORDS) -> DataFrame:
    """``word``: the words of 4 to 12 letters that most documents use."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\b[a-z]{4,12}\b"), F.lit(0)))
    counted = documents.select(F.explode(words).alias("word")).groupBy("word").count()
    return counted.orderBy(F.desc("count"), "word").limit(limit).select("word")


def with_features(candidates: DataFrame, words: DataFrame) -> DataFrame:
    """``candidates`` plus the numeric columns :data:`FEATURES`."""
    candidate = F.col("candidate")
    runs = candidates.select("candidate").distinct().withColumn(
        "word", F.explode(F.regexp_extract_all(F.lower("candidate"), F.lit("[a-z]{4,}"), F.lit(0)))
    )
    covered = runs.join(words, "word").groupBy("candidate").agg(F.sum(F.length("word")).alias("covered"))
    count = lambda pattern: F.regexp_count(candidate, F.lit(pattern)).cast("double")
    context = F.lower(F.concat_ws(" ", "before", "token", "after"))
    return candidates.join(covered, "candidate", "left").select(
        *[F.col(c) for c in candidates.columns],
        F.length(candidate).cast("double").alias("length"),
        (count(r"(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]") / F.length(candidate)).alias("changes"),
        (count("[A-Za-z]") / F.length(candidate)).alias("letters"),
        (F.size(F.array_distinct(F.split(candidate, ""))) / F.length(candidate)).alias("distinct_share"),
        (F.coalesce("covered", F.lit(0)) / F.length(candidate)).alias("coverage"),
        F.pmod(F.xxhash64("source"), F.lit(32)).cast("double").alias("place"),
        (F.expr("token <> candidate") | F.col("before").rlike("[=:]$")).cast("double").alias("after_sign"),
        F.replace(context, F.lower(candidate), F.lit("")).rlike(CREDENTIAL_WORDS).cast("double").alias("credential_beside"),
        F.pmod(F.xxhash64(F.lower("before")), F.lit(64)).cast("double").alias("word_before"),
    )


def label_by_format(candidates: DataFrame) -> DataFrame:
    """``candidates`` plus ``label``: 1 confirmed, 0 harmless, null unknown.

    Numbers and addresses assigned to a credential word stay unknown, since
    ``key=`` introduces both passwords and plain identifiers.
    """
    any_of = lambda column, patterns: F.col(column).rlike("|".join(patterns))
    lead = F.expr("substring_index(token, candidate, 1)")
    unlike_word = F.col("candidate").rlike("[^A-Za-z]|[A-Z]{6}")
    in_url = F.col("token").rlike(URL_PASSWORD) & lead.rlike("://[^/?#@]*:[^A-Za-z0-9+]*$")
    harmless = any_of("candidate", HARMLESS) | any_of("token", HARMLESS)
    in_token = lead.rlike(ASSIGNMENT)
    assigned = in_token | F.concat_ws(" ", "before", lead).rlike(ASSIGNMENT)
    return candidates.withColumn(
        "label",
        F.when(any_of("candidate", CONFIRMED) | in_url | (in_token & unlike_word & ~harmless), 1.0)
        .when((harmless & ~assigned) | F.col("token").contains(WEB_ADDRESS), 0.0)
        .when(assigned & unlike_word & ~harmless, 1.0).cast("double"),
    )


def classify(candidates: DataFrame, labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``candidates`` plus ``probability`` and ``is_secret``.

    Both inputs have the feature columns, ``labelled`` also ``label``. The
    forest learns from at most about ``max_labelled`` findings of either label,
    drawn by hash. If one label is missing, nothing can be told apart and every
    candidate stays a secret.
    """
    sizes = dict(labelled.where("label is not null").groupBy("label").count().collect())
    if len(sizes) < 2:
        return candidates.withColumn("probability", F.lit(1.0)).withColumn("is_secret", F.lit(True))
    draw = F.pmod(F.xxhash64("doc_id", "position", "part"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.when(F.col("label") == 1, max_labelled / sizes[1.0]).otherwise(max_labelled / sizes[0.0])
    sample = labelled.where("label is not null").where(draw < share)
    encoded = [f"{c}_group" for c in GROUPS]
    groups = OneHotEncoder(inputCols=GROUPS, outputCols=encoded, handleInvalid="keep")
    gather = VectorAssembler(
        inputCols=[c for c in FEATURES if c not in GROUPS] + encoded, outputCol="features", handleInvalid="keep"
    )
    forest = RandomForestClassifier(numTrees=30, maxDepth=8, seed=1, labelCol="label")
    model = Pipeline(stages=[groups, gather, forest]).fit(sample)
    scored = model.transform(candidates)
    probability: Column = vector_to_array("probability")[1]
    return scored.select(
        *[F.col(c) for c in candidates.columns], probability.alias("probability"),
    ).withColumn("is_secret", F.col("probability") >= 0.5)


def scan_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every candidate of the documents with its probability to be a secret.

    ``candidate_sha256`` identifies equal findings without showing them.
    """
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "source", "text")
    words = stored(common_words(documents), "dictionary")
    found = stored(find_candidates(documents), "found-values")  # read twice for the features
    candidates = stored(label_by_format(with_features(found, words)), "candidates")
    scored = classify(candidates, candidates)
    number = F.row_number().over(Window.partitionBy("doc_id").orderBy("position", "part"))
    return scored.select(
        "doc_id", number.alias("finding"), "position", F.length("candidate").alias("length"),
        F.sha2("candidate", 256).alias("candidate_sha256"), "label", "probability", "is_secret",
    )
