"""Credentials in documents: a wide pattern finds candidates, a random forest removes the false ones.

Everything runs as DataFrame expressions and Spark ML. The forest looks at a
candidate's length, its changes between kinds of characters, how much of it is
made of dictionary words, the path it comes from and the words beside it. It
learns from labelled findings; `label_findings` makes them from the corpus by
what is certain either way, and leaves all others without a label.
"""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.graph import written

CREDENTIAL = r"(?i)(token|secret|passw(or)?d|pwd|api.?key|access.?key|private.?key|auth|credential)"
_NAME = r"(?i:token|secret|passw(?:or)?d|pwd|api.?key|access.?key|private.?key|auth|credential)\w{0,20}[\"']?\s{0,2}"
_PADDING = r"(?:={1,2}+(?![\w+/=\"'-]))?+"
#: Runs of 12 or more key characters with a digit, or 24 or more without; and any value from 4 characters on that is
#: assigned to a credential's name. After a colon, as in prose, such a value is quoted or has a digit.
CANDIDATE = (rf"(?<![\w+/-])(?:(?:(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{{12,}}+|[\w+/-]{{24,}}+){_PADDING}"
             rf"|(?<=[=:>\"'\s])(?<=[=:>][\s\"']{{0,3}})(?:(?<={_NAME}=>?\s{{0,2}}[\"']?)|(?<={_NAME}:\s{{0,2}}[\"'])|(?<={_NAME}:\s{{0,2}})(?=[^\s\"'0-9]*+[0-9]))"
             r"(?!(?i:none|null|true|false)\b)[^\s\"'`,;&<>(){}\[\]=:]{4,}+)")
ASSIGNED = CREDENTIAL + r"\w*[\"']?\s*(=|:|=>)\s*[\"']?$"
SAMPLE_PATH = r"(?i)(test|example|sample|fixture|mock|doc)"
PLACEHOLDER = r"(?i)(example|changeme|placeholder|dummy|your|x{4}|0{6}|1234567)"
#: Keys that their own form gives away, wherever they stand: access keys of clouds, code hosts, payment, chat and map
#: services, and signed web tokens.
KNOWN_KEY = (r"^(AKIA[0-9A-Z]{16}|ASIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36,}|github_pat_\w{60,}|glpat-[\w-]{20,}|[sr]k_live_[0-9A-Za-z]{20,}"
             r"|xox[abprs]-[0-9A-Za-z-]{20,}|AIza[\w-]{35}|eyJ[\w-]{10,})$")
NEAR = 40
#: Credentials from this length on are also replaced where the same text repeats them.
LONG = 12
#: Frequent words that count as the dictionary, and labelled findings used of each kind.
DICTIONARY, TRAIN_PER_LABEL = 20_000, 10_000
FEATURES = ["length", "changes", "digits", "capitals", "variety", "words", "sample_path", "credential_near", "assigned", "quoted"]
REPLACEMENT = "[secret]"


def dictionary(docs: DataFrame, size: int = DICTIONARY) -> DataFrame:
    """The `size` most frequent lower-case words of three or more letters over all texts (column word)."""
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(r"(?<![a-z])[a-z]{3,}+"), F.lit(0))).alias("word"))
    return words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size).select("word")


def candidates(docs: DataFrame) -> DataFrame:
    """Every candidate with its place in the text and what stands beside it.

    `docs` has doc_id, text and, if known, source (a path). Returns doc_id, text_hash,
    source, start (characters before it), candidate, before and after.
    """
    if "source" not in docs.columns:
        docs = docs.withColumn("source", F.lit(None).cast("string"))
    rows = docs.where(F.col("text").rlike(CANDIDATE)).select("doc_id", F.xxhash64("text").alias("text_hash"), "source", "text")
    cut = F.struct(F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("f"), F.split("text", CANDIDATE, -1).alias("g"))

    def places(r):
        """One struct per candidate; `r` holds both arrays, so each pattern runs once per text."""
        sizes = F.zip_with(F.slice(r["g"], 1, F.size(r["f"])), r["f"], lambda g, f: F.length(g) + F.length(f))
        ends = F.aggregate(sizes, F.array(F.lit(0)), lambda ends, s: F.concat(ends, F.array(F.element_at(ends, -1) + s)))
        starts = F.zip_with(F.slice(ends, 1, F.size(r["f"])), r["g"], lambda end, g: end + F.length(g))
        placed = F.arrays_zip(r["f"].alias("f"), F.slice(starts, 1, F.size(r["f"])).alias("start"))
        return F.transform(placed, lambda p, i: F.struct(
            p["start"].alias("start"), p["f"].alias("candidate"), F.right(F.concat(
                F.coalesce(F.right(F.get(r["f"], i - 1), F.lit(NEAR)), F.lit("")), F.right(F.get(r["g"], i), F.lit(NEAR))), F.lit(NEAR)).alias("before"),
            F.left(F.get(r["g"], i + 1), F.lit(NEAR)).alias("after")))

    return rows.select("doc_id", "text_hash", "source", F.inline(F.flatten(F.transform(F.array(cut), places))))


def describe(found: DataFrame, words: DataFrame) -> DataFrame:
    """`found` with the forest's FEATURES; `words` is a dictionary of bounded size."""
    c = F.col("candidate")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(c, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    runs = found.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower(c), F.lit("[a-z]{3,}"), F.lit(0)))).alias("word"), "candidate").distinct()
    covered = runs.join(F.broadcast(words), "word").groupBy("candidate").agg(F.sum(F.length("word")).alias("covered"))
    share = lambda pattern: F.length(F.regexp_replace(c, pattern, "")) / F.length(c)
    number = lambda condition: F.coalesce(condition, F.lit(False)).cast("double")
    return found.join(covered, "candidate", "left").select(
        *found.columns, F.length(c).cast("double").alias("length"), (F.length(kinds) / F.length(c)).alias("changes"),
        share("[^0-9]").alias("digits"), share("[^A-Z]").alias("capitals"),
        (F.size(F.array_distinct(F.split(c, ""))) / F.length(c)).alias("variety"),
        F.least(F.lit(1.0), F.coalesce("covered", F.lit(0)) / F.length(c)).alias("words"),
        number(F.col("source").rlike(SAMPLE_PATH)).alias("sample_path"), number(F.col("before").rlike(CREDENTIAL)).alias("credential_near"),
        number(F.col("before").rlike(ASSIGNED)).alias("assigned"), number(F.col("before").rlike("[\"']$")).alias("quoted"))


def label_findings(found: DataFrame) -> DataFrame:
    """`found` with label 1.0 for known keys and mixed strings assigned to a credential's name, 0.0 for plain words, numbers and placeholders away from one, else null."""
    plain = (F.col("digits") == 1) | (F.col("digits") == 0) | F.col("candidate").rlike(PLACEHOLDER)
    return found.withColumn("label", F.when(((F.col("assigned") == 1) | F.col("candidate").rlike(KNOWN_KEY)) & ~plain, 1.0).when((F.col("assigned") == 0) & plain, 0.0))


def train_forest(labelled: DataFrame, per_label: int = TRAIN_PER_LABEL, trees: int = 30) -> Model | None:
    """A random forest from findings with FEATURES and label, at most `per_label` of each label; None without both labels."""
    pick = lambda label: labelled.where(F.col("label") == label).orderBy(F.xxhash64("candidate", "doc_id", "start")).limit(per_label)
    sample = pick(0.0).union(pick(1.0)).select("label", *FEATURES)
    if sample.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=trees, maxDepth=6, seed=17, featuresCol="features", labelCol="label")
    return forest.fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample))


def find_secrets(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Every candidate in the whole texts with the forest's probability that it is a credential.

    Returns doc_id, text_hash, start, candidate, probability and is_secret
    (probability >= `least`). Null and empty texts have no candidates; a row that
    occurs twice has its findings twice. Where the corpus cannot supply both kinds
    of labels, candidates assigned to a credential's name count as credentials.
    Keys of a known form always do, and placeholders of such a form never: the form is
    proof, and the corpus may hold none to learn from.
    """
    found = written(describe(written(candidates(docs), "candidates"), dictionary(docs)), "findings")
    forest = train_forest(label_findings(found))
    if forest is None:
        scored = found.withColumn("p", F.col("assigned"))
    else:
        ready = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found)
        scored = forest.transform(ready).withColumn("p", vector_to_array("probability")[1])
    proof = F.when(F.col("candidate").rlike(PLACEHOLDER), 0.0).otherwise(1.0)
    scored = scored.withColumn("p", F.when(F.col("candidate").rlike(KNOWN_KEY), proof).otherwise(F.col("p")))
    return scored.select("doc_id", "text_hash", "start", "candidate", F.col("p").alias("probability"), (F.col("p") >= least).alias("is_secret"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """`docs` with every credential in `text` replaced by REPLACEMENT; other rows and columns stay as they are."""
    secrets = (find_secrets(docs).where("is_secret").groupBy(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"))
               .agg(F.collect_set(F.struct("start", "candidate")).alias("__secrets")))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__text") == F.col("__hash"))
    text = F.aggregate(F.sort_array("__secrets", asc=False), F.col("text"), lambda text, s: F.overlay(
        text, F.lit(REPLACEMENT), s["start"] + 1, F.length(s["candidate"])))
    long = F.array_distinct(F.filter(F.col("__secrets")["candidate"], lambda s: F.length(s) >= LONG))
    text = F.aggregate(F.array_sort(long, lambda a, b: F.length(b) - F.length(a)), text,
                       lambda text, secret: F.replace(text, secret, F.lit(REPLACEMENT)))
    return (docs.withColumn("__text", F.xxhash64("text")).join(secrets, same, "left")
            .withColumn("text", F.when(F.col("__secrets").isNull(), F.col("text")).otherwise(text)).select(*docs.columns))
