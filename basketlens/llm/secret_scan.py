"""Secret scans: candidate strings judged by a random forest.

Long runs of letters and digits are candidates, and so are private key blocks and what is
assigned to a name such as "password": keys and tokens, but also hashes, file names and
placeholders. A random forest trained from labelled findings tells them apart by length,
how often the kind of character changes, how much of the string words cover, the path of
the document and the neighbouring words. Everything runs as DataFrame
expressions and Spark's own forest, inside the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.common import read_table

_PART = "[A-Za-z0-9+/_-]"
# At least 16 characters of a key alphabet, a letter and a digit among them.
_KEY = f"(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z]){_PART}{{16}}"
# Parts joined by dots, as in web tokens, are one candidate if any of them is a key.
_DOTTED = (f"(?<!{_PART})(?=(?:(?!{_KEY}){_PART}++\\.{{1,2}}){{0,8}}+{_KEY})"
           f"{_PART}++(?:\\.{{1,2}}{_PART}++)*+")
# A private key block as a whole; if its end is missing, the lines of the key.
_MARK = "PRIVATE KEY[A-Z ]{0,10}-----"
_BREAK = r"(?:\s|\\[rn])"
_BLOCK = (f"-----BEGIN [A-Z0-9 ]{{0,30}}{_MARK}"
          f"(?:(?:[^-]|-(?!----)){{1,100000}}+-----END [A-Z0-9 ]{{0,30}}{_MARK}"
          f"|(?:{_BREAK}*+[A-Za-z0-9+/=]{{40,}}+)++"
          f"(?:{_BREAK}++(?=[A-Za-z]*+[0-9+/=])[A-Za-z0-9+/=]++)?)")
# What is assigned to the name of a secret may be short and have no digit.
_VALUE = "[^\\s\"'`<>,;(){}\\[\\]]"
_NAMED = ("(?<=[=:>]\\s{0,2}[\"'`]?|(?i:bearer) )(?![=:>$]|https?:)"
          "(?<=(?i:secret|token|passw|api.?key|access.?key|private.?key|credential|auth(?!ors?\\b))"
          "\\w{0,12}[\"'`]?\\s{0,2}(?:=>|[=:]{1,2}=?)\\s{0,2}[\"'`]?|(?i:bearer) )"
          f"(?!{_VALUE}++[(\\[]){_VALUE}{{4,}}(?<![.:?])")
CANDIDATE = f"{_BLOCK}|{_NAMED}|{_DOTTED}"
NEAR = 40
PLACEHOLDER = "<secret>"

# Words that names, paths and placeholders are made of.
DICTIONARY = ("about", "account", "article", "backup", "build", "change", "client", "config",
              "content", "data", "default", "demo", "document", "download", "dummy", "example",
              "field", "file", "final", "header", "here", "http", "image", "index", "input", "insert",
              "item", "link", "local", "main", "name", "news", "node", "order", "output", "page",
              "path", "please", "post", "product", "release", "report", "sample", "section", "server",
              "service", "style", "system", "table", "test", "text", "title", "type", "update",
              "user", "value", "version", "view", "website", "your")

SECRET_NAMES = "(?i)(secret|token|passw|api.?key|access.?key|private.?key|credential|auth|bearer)"
HASH_NAMES = "(?i)(sha-?[0-9]|md5|commit|checksum|digest|hash|uuid|revision|etag|fingerprint|blob)"
SAMPLE_PATHS = "(?i)(test|example|sample|fixture|mock|demo)"

# Words that introduce something else when they stand right before a value.
OTHER_NAMES = "(?i)\\b(page|file|image|name|id|see)\\W{1,4}$"

FEATURES = ("length", "digits", "changes", "variety", "dictionary", "words", "block", "sample_path",
            "secret_name", "hash_name", "assigned", "quoted")
# At most so many findings train the forest, picked by hash.
MAX_TRAINING = 20_000


def _share(removed: str, text: Column) -> Column:
    """Share of ``text`` that the pattern ``removed`` covers."""
    return 1 - F.length(F.regexp_replace(text, removed, "")) / F.length(text)


def candidates(docs: DataFrame, path: str | None = "source") -> DataFrame:
    """One row per candidate: document, place among its candidates, the string, the text
    right before and after it, the part of ``before`` that no other candidate covers
    (``gap``), and the document's path. Null texts have none."""
    where = F.col(path).cast("string") if path and path in docs.columns else F.lit(None).cast("string")
    tail = lambda text: F.right(text, F.lit(NEAR))
    # A candidate and the gap before it have five characters or more, so eight reach far enough.
    earlier = lambda i: F.array_join(F.slice("tails", F.greatest(i - 8, F.lit(0)) + 1, F.least(i, F.lit(8))), "")
    found = F.transform("values", lambda value, i: F.struct(
        value.alias("value"), tail(F.concat(earlier(i), tail(F.col("gaps")[i]))).alias("before"),
        F.left(F.col("gaps")[i + 1], F.lit(NEAR)).alias("after"), tail(F.col("gaps")[i]).alias("gap")))
    return (docs.select("doc_id", "text", where.alias("path")).where(F.col("text").rlike(CANDIDATE))
            .select("doc_id", F.xxhash64("text").alias("text_hash"), "path",
                    F.split("text", CANDIDATE, -1).alias("gaps"),
                    F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("values"))
            .withColumn("tails", F.zip_with("gaps", "values", lambda gap, value: F.concat(
                tail(gap), tail(F.coalesce(value, F.lit(""))))))
            .select("doc_id", "text_hash", "path", F.posexplode(found).alias("place", "found"))
            .select("doc_id", "text_hash", "place", "path", "found.*"))


def with_features(found: DataFrame) -> DataFrame:
    """Add the forest's inputs to rows with ``value``, ``before``, ``after`` and ``path``."""
    value, before = F.col("value"), F.coalesce("before", F.lit(""))
    kind_changes = ("(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[a-z0-9])|(?<=[0-9])(?=[A-Za-z])")
    flag = lambda test: F.coalesce(test, F.lit(False)).cast("double")
    # The name that stands nearest to the value counts.
    nearest = lambda name, other: before.rlike(f"(?s){name}(?!.*{other})")
    return found.withColumns({
        "length": F.length(value).cast("double"),
        "digits": _share("[0-9]", value),
        "changes": F.regexp_count(value, F.lit(kind_changes)) / F.length(value),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / F.least(F.length(value), F.lit(64)),
        "dictionary": _share("|".join(DICTIONARY), F.lower(value)),
        "words": _share("[A-Z]?[a-z]{3,}", value),
        "block": flag(value.startswith("-----BEGIN")),
        "sample_path": flag(F.col("path").rlike(SAMPLE_PATHS)),
        "secret_name": flag(nearest(SECRET_NAMES, HASH_NAMES)),
        # A key block names itself.
        "hash_name": flag(~value.startswith("-----BEGIN")
                          & (nearest(HASH_NAMES, SECRET_NAMES) | before.rlike(OTHER_NAMES))),
        "assigned": flag(before.rlike("[=:]\\s*[\"'`]?$")),
        "quoted": flag(F.col("after").rlike("^[\"'`]"))})


def starter_findings(spark: SparkSession) -> DataFrame:
    """Labelled findings to begin with, before reviewers have judged any. The values are
    made up: digests of running numbers, as keys next to the names of secrets or alone, and
    the same kind of value next to the names of hashes; placeholders, addresses and names."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    value = (F.when(F.col("id") % 3 == 0, F.left(digest, F.lit(40)))
             .when(F.col("id") % 3 == 1, F.left(F.base64(F.unhex(digest)), F.lit(43)))
             .otherwise(F.concat(F.lit("sk_"), F.left(digest, F.lit(24)))))
    pick = lambda *texts: F.array(*map(F.lit, texts))[(F.col("id") % len(texts)).cast("int")]
    base = spark.range(0, 840, 1, 2)
    secret = base.select(value.alias("value"), F.lit("src/settings").alias("path"), pick(
        "token = \"", "api_key: ", "export SECRET_KEY=", "Authorization: Bearer ", "password = '").alias("before"),
        pick("\"", " ", "\n", " ", "'").alias("after"), F.lit(1).alias("label"))
    hashes = base.select(value.alias("value"), F.lit("docs/changes").alias("path"), pick(
        "commit ", "sha256:", "checksum = \"", "etag: ", "see page ", "file ", "name = \"").alias("before"),
        pick(" ", " ", "\"", "\n", " ", ".", "\"").alias("after"), F.lit(0).alias("label"))
    placeholders = base.select(
        F.concat(pick("your-token-here-", "example_value_", "insert-sample-text-"), F.col("id")).alias("value"),
        F.lit("tests/sample").alias("path"), pick("token = \"", "api_key: ").alias("before"),
        pick("\"", " ").alias("after"), F.lit(0).alias("label"))
    def more(label, path, value, before, after):
        return base.select(value.alias("value"), F.lit(path).alias("path"), before.alias("before"),
                           after.alias("after"), F.lit(label).alias("label"))

    mixed = F.regexp_replace(F.base64(F.unhex(digest)), "[=+/]", "")
    letters = F.regexp_replace(mixed, "[0-9]", "")
    plain = pick("use ", "log in with ", "\n", "", "it is ", "text and then ", ", ")
    ends = pick(" ", "\n", ".", "", ", ")
    web = F.concat(F.lit("eyJ"), F.left(mixed, F.lit(17)), F.lit("."), mixed, F.lit("."), F.reverse(mixed))
    block = F.concat(F.lit("-----BEGIN PRIVATE KEY-----\n"),
                     F.repeat(F.concat(mixed, F.lit("\n")), (F.col("id") % 30 + 1).cast("int")), F.lit("-----END PRIVATE KEY-----"))
    names = pick("password = \"", "secret: '", "\"token\": \"", "PASSWORD=")
    closed = pick("\"", "'", "\"", "\n")
    word = pick("required", "string", "optional", "None", "null", "true", "hidden", "forgotten", "settings.value")
    slug = F.concat(pick("/news/", "//www.", "", "the-"), pick("summer", "garden", "market", "football"),
                    pick("-", "_", ".com/"), pick("stories", "recipes", "results"), F.lit("-"),
                    (F.col("id") + 1200).cast("string"), pick("-for-everyone", "/index.html", "-part"))
    numbers = F.concat(pick("IMG_", "v", "scan-"), F.lit(20200000) + F.col("id"), F.lit("_"), F.col("id") * 977 + 100000)
    uuid = F.regexp_replace(F.left(digest, F.lit(32)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    rows = [secret, hashes, placeholders,
            more(1, "src/settings", value, plain, ends), more(1, "docs/notes", mixed, plain, ends),
            more(1, "docs/notes", web, plain, ends), more(1, "src/settings", block, plain, ends),
            more(1, "src/settings", F.left(mixed, F.lit(6) + F.col("id").cast("int") % 9), names, closed),
            more(1, "src/settings", F.left(letters, F.lit(6) + F.col("id").cast("int") % 9), names, closed),
            more(1, "src/settings", F.lower(F.left(letters, F.lit(8))), names, closed),
            more(0, "docs/notes", word, pick("password: ", "token: ", "secret = "), pick(" ", "\n", ",")),
            more(0, "docs/notes", slug, plain, ends), more(0, "docs/notes", numbers, plain, ends),
            more(0, "docs/notes", uuid, pick("id ", "uuid: ", "page ", "see "), ends)]
    return reduce(DataFrame.unionByName, rows)


def fit(findings: DataFrame, trees: int = 30, depth: int = 6) -> PipelineModel:
    """Train the forest from findings with ``value``, ``before``, ``after``, ``path`` and
    ``label`` (1: a secret). Rows without a value or label are left out."""
    known = findings.where("value != '' and label is not null")
    picked = known.orderBy(F.xxhash64("value", "before"), "value", "before").limit(MAX_TRAINING)
    forest = RandomForestClassifier(featuresCol="inputs", labelCol="label", numTrees=trees,
                                    maxDepth=depth, seed=11)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="inputs")
    return Pipeline(stages=[assembler, forest]).fit(with_features(picked))


def secret_scan(docs: DataFrame, findings: DataFrame | None = None, path: str | None = "source") -> DataFrame:
    """Every candidate of ``docs`` with its probability of being a secret and the verdict.

    ``findings`` are reviewed findings to train from; without them the starter findings
    serve. Documents without candidates, null texts among them, have no rows; repeated
    rows are scanned one by one.
    """
    model = fit(starter_findings(docs.sparkSession) if findings is None else findings)
    scored = model.transform(with_features(candidates(docs, path)))
    score = vector_to_array("probability")[1]
    return scored.select("doc_id", "text_hash", "place", F.length("value").alias("value_length"),
                         F.concat(F.left("value", F.least(F.lit(4), F.floor(F.length("value") / 4).cast("int"))),
                                  F.lit("...")).alias("masked"), F.col("gap").alias("before"),
                         score.alias("score"), (score >= 0.5).alias("is_secret"))


def redact(docs: DataFrame, scanned: DataFrame) -> DataFrame:
    """``docs`` with each secret replaced by a placeholder; all else stays as it is."""
    places = (scanned.where("is_secret").groupBy("doc_id", "text_hash")
              .agg(F.collect_set("place").alias("places")))
    text = F.col("row.text")
    shown = F.transform(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), lambda v, i: F.when(
        F.array_contains("places", i), F.lit(PLACEHOLDER)).otherwise(v))
    clean = F.array_join(F.zip_with(F.split(text, CANDIDATE, -1), shown, lambda gap, v: F.concat(
        gap, F.coalesce(v, F.lit("")))), "")
    clean = F.when(F.col("places").isNull(), text).otherwise(clean)
    return (docs.select(F.struct("*").alias("row"))
            .join(places, F.col("row.doc_id").eqNullSafe(F.col("doc_id"))
                  & (F.xxhash64(text) == F.col("text_hash")), "left")
            .select(*[(clean if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns]))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secret candidates of every text of the ``documents`` table with their verdicts."""
    return secret_scan(read_table(spark, root, "documents"))
