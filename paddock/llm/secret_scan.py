"""Credentials in texts: a random forest removes the false positives among all that looks like one.

Every long run of key characters in a text is a candidate, and so is any shorter or
punctuated value that is assigned to a credential's name. A random forest judges every
candidate by its length, how often it changes between letters, digits and cases, how much
of it a dictionary of the corpus's letter groups covers, whether it looks like or lies in a
path, and the words around it: is it assigned to a credential's name, is such a name near,
or one of a checksum or another harmless number?

The forest learns from labelled findings. Reviewed findings of your own can be passed in. Without
them it learns from examples whose labels are known because they are drawn here: keys and
passwords on one side, and numbers, slugs, paths, identifiers and checksums on the other, put
between the corpus's own words. Both kinds occur with and without a credential's name.

Everything runs as DataFrame expressions and Spark's own forest.

Defined cases: a null or empty text has no candidates; repeated rows give repeated
findings; when the labelled findings are all of one kind there is nothing to learn,
and a finding counts as that kind; a value with white space is judged word by word; extra columns are not read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources.workspace import cut_lineage

SHORTEST = 16  # of a candidate without a credential's name
SHORTEST_NAMED = 6
CANDIDATE = r"[A-Za-z0-9_+/\-]{16,}={0,2}"
# Whole words, at least to the right: "auth" is one in "oauth" and "auth_id", but not in "author".
CREDENTIAL_NAMES = r"(?i)(?:token|secret|password|passwort|passwd|passw|pwd|(?:api|access|private)_?-?key|credential|auth|bearer)s?(?![a-z])"
# Names of long values that open nothing.
HARMLESS_NAMES = r"(?i)(?<![a-z])(?:commit|revision|checksum|digest|hash|sha-?\d*|md5|etag|integrity|uuid|isbn|order|invoice|count|number|total|size)s?(?![a-z])"
# A credential's name, a sign of assignment and the value, which lies in the last word.
ASSIGNED = (
    CREDENTIAL_NAMES.replace("(?![a-z])", "") + r"(?:[_-]?(?:key|id|value|string))?[_-]?\d{0,3}[\"'`\])]{0,3}"
    r"\s*(?::=|=>|[=:])\s*[\"'`]?([^\s\"'`]{5,}[^\s\"'`,;.)}\]<>])\S*$"
)
CHANGES = r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])"
TRAINING_ROWS = 20_000  # labelled findings of each kind, at most about
DICTIONARY_GROUPS = 3_000
CONTEXT_WORDS = 2_000
FEATURES = [
    "length", "change_share", "different_share", "digit_share", "covered_share",
    "separator_share", "in_address", "named", "credential_near", "harmless_near",
]


def _picked(key: str, rows: int, wanted: int) -> Column:
    """About ``wanted`` of ``rows`` rows, the same ones each time."""
    return F.pmod(F.xxhash64(key), F.lit(1 << 30)) < F.lit(int((1 << 30) * min(1.0, wanted / max(1, rows))))


def corpus_dictionary(docs: DataFrame) -> tuple[list[str], list[str]]:
    """The most frequent three-letter groups and the most frequent words of all documents."""
    # Each different word is cut into groups once, however often it occurs.
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"[a-z]{3,}"), F.lit(0))).alias("word")).groupBy("word").count()
    words = cut_lineage(words)
    starts = F.sequence(F.lit(1), F.length("word") - 2)
    groups = words.select("count", F.explode(F.transform(starts, lambda i: F.substring(F.col("word"), i, F.lit(3)))).alias("g"))
    groups = groups.groupBy("g").agg(F.sum("count").alias("n")).orderBy(F.desc("n"), "g").limit(DICTIONARY_GROUPS)
    common = words.where(F.length("word") < SHORTEST).orderBy(F.desc("count"), "word").limit(CONTEXT_WORDS)
    return [r["g"] for r in groups.collect()], [r["word"] for r in common.collect()]


def candidates(docs: DataFrame, dictionary: list[str]) -> DataFrame:
    """``doc_id, word_index, value`` and the ``FEATURES`` of every candidate."""
    words = F.split(F.coalesce("text", F.lit("")), r"\s+")

    def worth_a_look(index: Column) -> Column:
        own, before = F.element_at("words", index.cast("int")), F.coalesce(F.get("words", index.cast("int") - 2), F.lit(""))
        return (F.length(own) >= SHORTEST) | ((F.length(own) >= SHORTEST_NAMED) & F.concat(before, own).rlike("[=:]"))

    def around(index: Column) -> Column:
        return F.struct(
            index.alias("word_index"),
            *[F.coalesce(F.get("words", index.cast("int") - 1 + step), F.lit("")).alias(name) for name, step in (("before2", -2), ("before", -1), ("own", 0), ("after", 1))],
        )

    found = docs.select("doc_id", words.alias("words")).select("doc_id", F.explode(F.transform(F.filter(F.sequence(F.lit(1), F.size("words")), worth_a_look), around)).alias("c"))
    found = found.select("doc_id", "c.*")
    found = found.withColumn("given", F.regexp_extract(F.concat_ws(" ", "before2", "before", "own"), ASSIGNED, 1))
    runs = F.filter(F.regexp_extract_all("own", F.lit(CANDIDATE), F.lit(0)), lambda run: ~F.contains("given", run))
    found = found.select("*", F.explode(F.concat(F.when(F.col("given") != "", F.array("given")).otherwise(F.array()), runs)).alias("value"))
    low, length = F.lower("value"), F.length("value")
    starts = F.sequence(F.lit(1), length - 2)
    covered = F.size(F.filter(F.transform(starts, lambda i: F.substring(low, i, F.lit(3))), lambda g: g.isin(dictionary or [""])))
    near = F.concat_ws(" ", "before2", "before", F.replace("own", "value", F.lit(" ")), "after")
    features = {
        "length": length,
        "change_share": F.regexp_count("value", F.lit(CHANGES)) / length,
        "different_share": F.size(F.array_distinct(F.split("value", ""))) / F.least(length, F.lit(SHORTEST)),
        "digit_share": F.regexp_count("value", F.lit("[0-9]")) / length,
        "covered_share": covered / (length - 2),
        "separator_share": F.regexp_count("value", F.lit(r"[_/\-]")) / length,
        "in_address": F.col("own").rlike(r"://|^\.{0,2}/"),
        "named": F.col("value") == F.col("given"),
        "credential_near": near.rlike(CREDENTIAL_NAMES),
        "harmless_near": near.rlike(HARMLESS_NAMES),
    }
    return found.select("doc_id", "word_index", "value", *[features[name].cast("double").alias(name) for name in FEATURES])


def drawn_examples(spark: SparkSession, common_words: list[str], rows: int = TRAINING_ROWS) -> DataFrame:
    """``text, label``: short texts around one drawn value each, label 1 if it is a credential."""
    words = F.split(F.lit(" ".join(common_words) or "word"), " ")

    def number(salt: str, below: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(below))

    def one_of(salt: str, *options: str) -> Column:
        return F.element_at(F.lit(list(options)), (number(salt, len(options)) + 1).cast("int"))

    def word(salt: str) -> Column:
        return F.element_at(words, (number(salt, len(common_words) or 1) + 1).cast("int"))

    def cut(text: Column, *lengths: int) -> Column:
        return F.substring(text, F.lit(1), F.element_at(F.lit(list(lengths)), (number("length", len(lengths)) + 1).cast("int")))

    parts = {n: word(n) for n in ("a", "b", "c", "d", "host", "before2", "before", "after")}
    parts["digest"] = F.sha2(F.concat(F.lit("example"), F.col("id").cast("string")), 256)
    a, b, c, d = map(F.col, "abcd")
    digest, base64 = F.col("digest"), F.base64(F.unhex("digest"))
    year, digits = (number("year", 60) + 1970).cast("string"), F.lpad(number("digits", 10**16).cast("string"), 16, "7")
    hex_key = cut(digest, 20, 24, 32, 40, 64)
    keys = [
        hex_key, hex_key, F.upper(hex_key), cut(base64, 20, 24, 32, 44),
        F.concat(one_of("prefix", "AKIA", "ghp_", "sk_live_", "xoxb-"), cut(F.translate(base64, "+/=", ""), 16, 24, 36)),
    ]
    two = F.concat(a, b)
    passwords = [
        F.concat(F.initcap(a), cut(digits, 2, 3, 4), one_of("sign", "", "!", "?", "#", "&")),
        F.concat(F.translate(cut(two, 6, 8, 10), "aeio", "@310"), one_of("sign", "!", "7", "&3", "$")),
        F.concat(cut(F.translate(digest, "0123456789", "ghijklmnop"), 5, 6, 8), cut(digits, 1, 2, 3), one_of("sign", "", "!", "#", "&")),
        cut(base64, 8, 10, 12), cut(digits, 6, 8, 10),
    ]
    slug = F.concat_ws("-", a, b, c, year)
    plain = [
        slug, F.concat_ws("-", a, b, c, d),
        F.concat_ws("/", a, year, F.lit("05"), slug), F.concat_ws("/", a, b, c, d),
        F.concat(a, F.initcap(b), F.initcap(c), F.initcap(d)), F.concat_ws("_", a, b, c, d),
        F.concat(two, c, d),
    ]
    letters = [cut(F.translate(digest, "0123456789", "ghijklmnop"), 6, 8, 10, 12), cut(F.concat(two, c), 6, 8, 10, 12)]

    name = one_of("name", "token", "api_key", "password", "client_secret", "AWS_SECRET_ACCESS_KEY", "auth", "PASSWD")
    harmless = one_of("harmless", "commit", "checksum", "sha256", "md5", "revision", "order number", "token count", "total", "uuid")
    sign, quote = one_of("assign", " = ", "=", ": ", " := "), one_of("quote", '"', "'", "")

    def assigned(value: Column) -> Column:
        return F.concat(name, sign, quote, value, quote)

    def alone(value: Column) -> Column:
        return F.concat(one_of("open", "", "", "[", "(", '"'), value, one_of("close", "", "", "]", ",", "."))

    def linked(value: Column) -> Column:
        return F.concat(F.lit("https://"), F.col("host"), one_of("domain", ".org/", ".com/", ".net/x?id="), value)

    def counted(value: Column) -> Column:
        return F.concat(harmless, one_of("assign", " ", ": ", "=", " = "), value)

    secret = [form(v) for form in (assigned, alone, linked) for v in keys] + [assigned(v) for v in passwords]
    other = [form(v) for form in (assigned, alone, linked, counted) for v in plain] + [assigned(v) for v in letters]
    other += [counted(hex_key), counted(hex_key), counted(digits), alone(digits), alone(digits), linked(digits)]

    def drawn(forms: list[Column], label: int) -> DataFrame:
        texts = spark.range(rows, numPartitions=4).withColumns(parts)
        form = F.col("id") % len(forms)
        text = reduce(lambda so_far, i: so_far.when(form == i, forms[i]), range(1, len(forms)), F.when(form == 0, forms[0]))
        return texts.select(F.concat_ws(" ", F.col("before2"), F.col("before"), text, F.col("after")).alias("text"), F.lit(float(label)).alias("label"))

    return drawn(secret, 1).unionByName(drawn(other, 0))


def labelled_examples(spark: SparkSession, dictionary: list[str], common_words: list[str]) -> DataFrame:
    """:func:`candidates` of the drawn examples, with their ``label``."""
    texts = drawn_examples(spark, common_words).select(F.struct("label").alias("doc_id"), "text")
    return candidates(texts, dictionary).withColumn("label", F.col("doc_id.label"))


def judge(found: DataFrame, labelled: DataFrame) -> DataFrame:
    """``found`` with ``probability`` of being a secret, by a forest trained on a bounded sample of ``labelled``."""
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return found.withColumn("probability", F.lit(float(next(iter(sizes), 0.0))))
    kinds = [labelled.where((F.col("label") == kind) & _picked("value", n, TRAINING_ROWS)) for kind, n in sizes.items()]
    sample = cut_lineage(reduce(DataFrame.unionByName, kinds).select("label", *FEATURES).coalesce(8))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=30, maxDepth=9, minInstancesPerNode=5, featureSubsetStrategy="0.5", seed=7)
    model = forest.fit(assembler.transform(sample))
    return model.transform(assembler.transform(found)).drop("rawPrediction", "prediction", "features").withColumn(
        "probability", vector_to_array("probability")[1]
    )


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """``doc_id, word_index, value, probability`` of every secret; ``labelled`` has the columns of :func:`candidates` and ``label``."""
    dictionary, common_words = corpus_dictionary(docs)
    if labelled is None:
        labelled = cut_lineage(labelled_examples(docs.sparkSession, dictionary, common_words))
    judged = judge(cut_lineage(candidates(docs, dictionary)), labelled)
    return judged.where(F.col("probability") >= threshold).select("doc_id", "word_index", "value", "probability")


def redact_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in its text replaced by ``mask``; all documents stay."""
    secrets = find_secrets(docs).groupBy(F.col("doc_id").alias("__id")).agg(F.sort_array(F.collect_set("value"), asc=False).alias("__values"))
    masked = F.aggregate("__values", F.col("text"), lambda text, value: F.replace(text, value, F.lit(mask)))
    joined = docs.join(secrets, docs["doc_id"].eqNullSafe(secrets["__id"]), "left").withColumn("text", F.when(F.col("__id").isNull() & F.col("__values").isNull(), F.col("text")).otherwise(masked))
    return joined.select(*docs.columns)
