"""Finding secrets in texts, with a random forest that removes false positives.

Long runs of token characters are candidates, and so is whatever is assigned
to a credential's name.  Each gets features of its
length, of how its characters follow one another, of how much of it a
dictionary of the corpus's own frequent words covers, of whether it looks like
part of a path or address, and of the words beside it.  A forest trained on
labelled findings decides which candidates are secrets.

Everything here is DataFrame operations and a JVM-side forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shared import staged
from tidemark.sources.tables import read_table

#: The characters that keys and tokens are made of; "=" only pads their ends.
TOKEN = "[A-Za-z0-9+/_.@-]"
#: A long run: 16 or more characters of a token and its padding, among them a digit.
RUN = (rf"(?<!{TOKEN})(?=[A-Za-z+/_.@-]*[0-9])"
       rf"(?:{TOKEN}{{16,}}={{0,2}}|{TOKEN}{{15}}=|{TOKEN}{{14}}==)(?!{TOKEN})")
#: The words before and after which credentials are usually written.
CREDENTIAL_WORDS = ("api", "apikey", "auth", "bearer", "credential", "key", "passwd", "password", "private",
                    "pwd", "secret", "token")
#: A credential's name and the sign that assigns to it, on one line.
NAME = r"(?<![A-Za-z])(?i:" + "|".join(CREDENTIAL_WORDS) + r")s?[\"'`\]]{0,2}"
SIGN = "(?:=>|[:=]?=|:)"
ASSIGNMENT = rf"{NAME}[ \t]{{0,8}}{SIGN}[ \t]{{0,8}}"
#: An assignment with more blanks than that beside its sign, as in aligned columns: name, blanks, sign, blanks.
FAR_SIGN = r"[ \t]{9}[:=]|[:=>][ \t]{9}"
FAR_ASSIGNMENT = (rf"((?<!{TOKEN}){TOKEN}*{NAME})"
                  rf"(?:([ \t]{{9,}}+)({SIGN})([ \t]*+)|([ \t]*+)({SIGN})([ \t]{{9,}}+))")
#: What an unquoted value ends before: closing signs, a closing tag, the next NAME= of a list.
END = r"[,;.)\]}>]{1,9}(?:[\s\"'`]|$)|</|[&;,][\w .-]{1,30}="
#: A value assigned to such a name, whatever its length and signs: all between quotes, or up to a blank or quote.
#: The short looks back for a sign only spare the long ones for a name.
ASSIGNED = (r"(?<=[=:> \t\"'`])(?<=[=:>][ \t]{0,8}(?:[bfru]{0,2}[\"'`])?)(?:"
            + "".join(rf"(?<={ASSIGNMENT}[bfru]{{0,2}}{q})(?:[^{q}\\\n]|\\.)++(?={q})|" for q in "\"'`")
            + rf"(?<={ASSIGNMENT}[\"'`]?)(?![=:>]|[bfru]{{0,2}}[\"'`])(?:(?!{END})[^\s\"'`])++)")
CANDIDATE = f"{ASSIGNED}|{RUN}"
#: Assigned values that stand for something else: calls, references, placeholders, addresses and short numbers.
STAND_IN = (r"^[A-Za-z_][\w.]*[(\[]|^[$%]?[({<\[]|^[*.x_-]+$|^[A-Za-z]+(?:[._][A-Za-z]+)+$"
            r"|^[\w.+-]+@[\w-]+\.[\w.-]+$|^[0-9.,]{1,5}$")
#: The text before an assigned value; a long run may also stand on the next line.
TO_NAME = ASSIGNMENT.replace(r"[ \t]", r"\s") + r"(?:[bfru]{0,2}[\"'`])?$"
BESIDE = 40
MAX_LABELLED = 20_000
REPLACEMENT = "[SECRET]"
#: Secrets that ordinary text doesn't hold by chance: long ones, and those that mix letters with other signs.
UNMISTAKABLE = r"^.{16}|^(?=.*[A-Za-z])(?=.*[^A-Za-z\s]).{8}"
FEATURES = ("length", "digits", "switches", "repeats", "distinct", "hexadecimal", "covered", "separators",
            "address", "named", "assigned", "quoted")


def candidates(docs: DataFrame) -> DataFrame:
    """All candidates of whole texts: doc_id, start (from 0), value, before, after.

    Null and empty texts have none; a value that occurs several times in a
    text is found at each place.
    """
    # Far blanks beside a sign go before the name instead: all lengths and the value's place stay the same.
    aligned = F.col("text").rlike(FAR_SIGN)
    docs = docs.select("doc_id", F.when(aligned, F.col("text")).alias("original"), F.when(
        aligned, F.regexp_replace("text", FAR_ASSIGNMENT, "$2$4$5$7$1$3$6")).otherwise(F.col("text")).alias("text"))
    pieces = F.split("text", CANDIDATE)
    values = F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))
    found = docs.filter(F.col("text").rlike(CANDIDATE)).select(
        "doc_id", "original", pieces.alias("pieces"), values.alias("values"))
    # A text is the pieces between candidates and the candidates in turn.
    lengths = F.transform(F.arrays_zip(F.col("pieces"), F.col("values")), lambda x: F.named_struct(
        F.lit("piece"), F.length(x["pieces"]), F.lit("value"), F.coalesce(F.length(x["values"]), F.lit(0))))
    ends = F.aggregate(lengths, F.array(F.lit(0)), lambda done, x: F.concat(
        done, F.array(F.element_at(done, -1) + x["piece"] + x["value"])))
    return (found.withColumn("ends", ends)
            .select("doc_id", "original", "pieces", "ends", "values", F.posexplode("values").alias("n", "value"))
            .withColumn("start", F.element_at("ends", F.col("n") + 2) - F.length("value"))
            .select("doc_id", "start", F.coalesce(
                        F.substr("original", F.col("start") + 1, F.length("value")), "value").alias("value"),
                    # The name of a value can be a candidate itself.
                    F.lower(F.right(F.concat(F.coalesce(F.get("values", F.col("n") - 1), F.lit("")),
                                             F.element_at("pieces", F.col("n") + 1)), F.lit(BESIDE))).alias("before"),
                    F.lower(F.left(F.element_at("pieces", F.col("n") + 2), F.lit(BESIDE))).alias("after")))


def _kinds(value: Column) -> Column:
    """The value with lower-case letters, capitals and digits each written as one sign."""
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]", "a"), "[A-Z]", "b"), "[0-9]", "0")


def with_features(found: DataFrame, words: DataFrame | None = None) -> DataFrame:
    """Add the forest's inputs to candidates.

    ``words`` (column ``word``) is a dictionary; the share of a candidate's
    letters in runs found there is its coverage.  Without it nothing is covered.
    """
    value, length = F.col("value"), F.length("value").cast("double")
    kinds = _kinds(value)
    switches = F.length(F.regexp_replace(kinds, r"(.)\1*", "x"))
    named = "(?<![a-z])(?:" + "|".join(CREDENTIAL_WORDS) + r")s?\W{0,6}$|" + TO_NAME
    out = (found
           .withColumn("length", length)
           .withColumn("digits", F.length(F.regexp_replace(value, "[^0-9]", "")) / length)
           .withColumn("switches", switches / length)
           .withColumn("repeats", F.size(F.regexp_extract_all(value, F.lit(r"(.)\1"), F.lit(0))) / length)
           .withColumn("distinct", F.size(F.array_distinct(F.split(value, ""))) / length)
           .withColumn("hexadecimal", F.lower(value).rlike("^[0-9a-f]+$").cast("double"))
           .withColumn("separators", F.length(F.regexp_replace(value, "[A-Za-z0-9]", "")) / length)
           .withColumn("address", (value.rlike("@|^[0-9.]+$|^[A-Za-z0-9_-]*[/.][A-Za-z0-9_-]+[/.]")
                                   | F.col("before").rlike(r"[/\\]$|://\S*$")).cast("double"))
           .withColumn("named", F.col("before").rlike(named).cast("double"))
           .withColumn("assigned", F.col("before").rlike(r"[=:]\s*[\"']?$").cast("double"))
           .withColumn("quoted", (F.col("before").rlike("[\"'`]$") & F.col("after").rlike("^[\"'`]")).cast("double")))
    if words is None:
        return out.withColumn("covered", F.lit(0.0))
    runs = (found.select("value").distinct()
            .select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0))).alias("word")))
    covered = (runs.join(words.select("word").distinct(), "word").groupBy("value")
               .agg(F.sum(F.length("word")).alias("_covered")))
    return (out.join(covered, "value", "left")
            .withColumn("covered", F.coalesce(F.col("_covered"), F.lit(0)) / F.col("length")).drop("_covered"))


def frequent_words(docs: DataFrame, found: DataFrame, least: int = 3) -> DataFrame:
    """The letter runs of candidates that ``least`` or more texts also have as words of their own.

    Words after ":" or "=" don't count: a password that many texts repeat is no word.
    """
    runs = found.select(F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0))).alias("word"))
    words = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower("text"), F.lit(r"(?<!\S)(?<![=:]\s)[a-z]{3,}(?!\S)"), F.lit(0)))).alias("word"))
    return (words.groupBy("word").count().filter(F.col("count") >= least)
            .join(runs.distinct(), "word", "left_semi").select("word"))


def _rule() -> Column:
    """1 for clear secrets, 0 for clear others, else null; of candidates with features.

    A clear secret is assigned to a credential's name and mixes letters with
    digits, or is a long word that the corpus doesn't use.  Clear others are
    stand-ins and words of the corpus, and without such a name also addresses,
    plain numbers and any single word.
    """
    value = F.col("value")
    word = value.rlike("^[A-Za-z]+$")
    return (F.when(~F.col("before").rlike(TO_NAME),
                   F.when(value.rlike(r"@|^[0-9.+/=_-]+$|^[A-Za-z]+[.,]*[0-9]{0,4}[.,]*$"), 0))
            .when(value.rlike(STAND_IN) | (word & ((F.col("covered") > 0.5) | (F.length("value") < 6))), 0)
            .when((value.rlike("[A-Za-z]") & value.rlike("[0-9].*[0-9]")) | (word & (F.length("value") >= 12)), 1))


def rule_labels(found: DataFrame) -> DataFrame:
    """Labelled findings where none are at hand: the clear cases, the rest left out."""
    return found.withColumn("label", _rule()).filter("label IS NOT NULL")


def train_forest(labelled: DataFrame, limit: int = MAX_LABELLED, trees: int = 20, seed: int = 5
                 ) -> RandomForestClassificationModel | None:
    """Train on at most ``limit`` labelled findings of either label, chosen by hash; None if a label is missing."""
    known = labelled.select(*FEATURES, F.col("label").cast("double").alias("label"),
                            F.xxhash64("doc_id", "start").alias("_order"))
    drawn = [known.filter(F.col("label") == label).orderBy("_order").limit(limit) for label in (0, 1)]
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        drawn[0].union(drawn[1])).select("features", "label").cache()
    try:
        if {r["label"] for r in rows.select("label").distinct().collect()} != {0.0, 1.0}:
            return None
        return RandomForestClassifier(numTrees=trees, maxDepth=6, seed=seed, featureSubsetStrategy="sqrt").fit(rows)
    finally:
        rows.unpersist()


def scan(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Judge every candidate: doc_id, start, value, score, secret.

    ``labelled`` holds known findings (columns of ``candidates`` and
    ``label``); without it, clear cases are labelled by rule.  Where these
    don't show both kinds, all beside a credential's name but clear others
    are secrets.
    """
    found = staged(candidates(docs), "secret_candidates")
    words = frequent_words(docs, found)
    featured = with_features(found, words).checkpoint()
    known = rule_labels(featured) if labelled is None else with_features(labelled, words)
    forest = train_forest(known)
    if forest is None:
        score = F.when(_rule() == 0, 0.0).otherwise(F.col("named"))
        return featured.select("doc_id", "start", "value", score.alias("score"), (score > 0).alias("secret"))
    scored = forest.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(featured))
    score = vector_to_array("probability")[1]
    return scored.select("doc_id", "start", "value", score.alias("score"), (score >= 0.5).alias("secret"))


def redacted(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``docs`` with every secret in its texts replaced by a mark; all rows and columns stay.

    Secrets that can't be ordinary words or numbers are also replaced where
    else their text repeats them.
    """
    # Findings are matched by text, as ids can be missing or stand for several texts.
    docs_key = F.sha2(F.col("text").cast("binary"), 256)
    values = (scan(docs.select(docs_key.alias("doc_id"), "text"), labelled).filter("secret").groupBy("doc_id")
              .agg(F.sort_array(F.collect_set(F.struct("start", "value")), asc=False).alias("_secrets"))
              .withColumnRenamed("doc_id", "_text_key"))
    # From the last to the first, so that places before a mark stay valid.
    marked = F.aggregate("_secrets", F.col("text"), lambda done, s: F.concat(
        F.left(done, s["start"]), F.lit(REPLACEMENT),
        F.right(done, F.length(done) - s["start"] - F.length(s["value"]))))
    own = F.filter(F.array_distinct(F.col("_secrets.value")), lambda value: value.rlike(UNMISTAKABLE))
    text = F.aggregate(F.sort_array(own, asc=False), marked, lambda done, value: F.replace(done, value, F.lit(REPLACEMENT)))
    out = (docs.withColumn("_text_key", docs_key).join(values, "_text_key", "left")
           .withColumn("text", F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(text)))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_secrets").isNull(), F.col("n_chars"))
                             .otherwise(F.length("text").cast("bigint")))
    return out.select(*docs.columns)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret-like string in the documents of ``folder``, with the forest's score and decision."""
    return scan(read_table(spark, folder, "documents"))
