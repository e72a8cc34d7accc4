"""License detection by diagonal voting over word k-grams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.notices import NOTICES

# Words: ASCII letters and digits, and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Pairs of words such as "of the" would hit the notices in every text.
GRAM = 3

# Phrases that must stand word for word.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Diagonals this close belong to one copy of a notice with words added or left out.
DRIFT = 3
# Share of a notice's words that a span must hold.
COVER = 0.6


def _words(text: Column) -> Column:
    # Two letters outside ASCII have lower-case forms with ASCII letters in them; any other letter may stand for them.
    kept = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("é")), F.lit("İ"),
                     F.lit("é"))
    return F.regexp_extract_all(F.lower(kept), F.lit(WORD), F.lit(0))


def _grams(words: Column, phrases: list[list[str]]) -> Column:
    """Per word, the word and the hash of the phrase that starts there or, without one, of the k-gram.

    The last k-grams of a text are short and match nothing.
    """
    def gram(word: Column, place: Column) -> Column:
        found = F.xxhash64(word, *[F.get(words, place + n) for n in range(1, GRAM)])
        # A longer phrase is asked for before those that it starts with.
        for phrase in sorted(phrases, key=len):
            stands = word == phrase[0]
            for n, other in enumerate(phrase[1:], 1):
                stands &= F.get(words, place + n) == other
            found = F.when(stands, F.xxhash64(*map(F.lit, phrase))).otherwise(found)
        return F.struct(found.alias("gram"), word.alias("word"))

    return F.transform(words, gram)


def template_grams(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """gram, word, template, at (place in the template), size (its words), exact and label.

    A phrase is a single gram, a notice has one per word.
    """
    texts = [(n, t, label, n < len(phrases)) for n, (t, label) in enumerate([*phrases.items(), *notices.items()])]
    templates = spark.createDataFrame(texts, "template int, text string, label string, exact boolean")
    words = templates.withColumn("words", _words(F.col("text")))
    grams = _grams(F.col("words"), [p.split() for p in phrases])
    found = F.slice(grams, 1, F.when(F.col("exact"), 1).otherwise(F.size("words") - (GRAM - 1)))
    return words.select("template", "label", "exact", F.size("words").cast("long").alias("size"),
                        F.posexplode(found).alias("at", "found")).select("*", "found.gram", "found.word").drop("found")


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License phrases and notices in every document.

    Every k-gram of every text is joined to its places in the templates, and the words at both places are compared. Each
    hit votes for its diagonal, the distance between its place in the text and in the template. A phrase (lower-case words
    with single spaces) stands wherever it gets a vote; of phrases that start at the same word, the longest counts. A notice
    stands where neighbouring diagonals together hold enough of its words within twice its length.

    Returns doc_id, n_words and ``spans``, an array of (start, end, label, exact, cover) in words, ``end`` exclusive,
    sorted. One row comes back per input row, repeated rows included; a null text counts as empty, a document without
    licenses has an empty array, and other columns are ignored.
    """
    spark = docs.sparkSession
    split = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col).alias("doc_id"),
                        _words(F.col(text_col)).alias("words"))
    # An empty gram at place -1 stands for the document itself, so that documents without a hit stay in the result.
    itself = F.array(F.lit(None).cast("struct<gram:bigint,word:string>"))
    grams = split.select("row_id", "doc_id", F.size("words").cast("long").alias("n_words"), F.posexplode(
        F.concat(itself, _grams(F.col("words"), [p.split() for p in phrases]))).alias("place", "found"))
    grams = grams.select("row_id", "doc_id", "n_words", "place", "found.gram", "found.word")
    # The templates are constants of a few hundred grams. What remains is dealt once, by document.
    hits = (grams.join(F.broadcast(template_grams(spark, phrases, notices)), ["gram", "word"], "left")
            .where(F.col("template").isNotNull() | F.col("gram").isNull())
            .withColumn("place", F.col("place") - 1).repartition("row_id"))
    document, template = ["row_id", "doc_id", "n_words"], ["template", "label", "exact", "size"]
    length = F.when(F.col("exact"), F.col("size")).otherwise(GRAM)
    diagonals = (hits.withColumn("diagonal", F.col("place") - F.col("at"))
                 .groupBy(*document, *template, "diagonal")
                 .agg(F.min("place").alias("start"), F.max("place").alias("last"), F.collect_set("at").alias("votes"))
                 .withColumn("end", F.col("last") + length)
                 .where(F.col("template").isNull() | F.col("exact") | (F.size("votes") > 1)))
    along = Window.partitionBy("row_id", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > DRIFT)
    copies = diagonals.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
    copies = copies.withColumn("copy", F.sum("apart").over(along))
    places = F.array_distinct(F.flatten(F.transform(
        F.flatten(F.collect_list("votes")), lambda at: F.sequence(at, at + (GRAM - 1)))))
    spans = (copies.groupBy(*document, *template, "copy")
             .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.size(places).alias("held"))
             .withColumn("cover", F.when(F.col("exact"), 1.0).otherwise(F.col("held") / F.col("size"))))
    verified = (F.col("cover") >= COVER) & (F.col("end") - F.col("start") <= 2 * F.col("size"))
    span = F.when(F.col("exact") | verified, F.struct("start", "end", "label", "exact", "cover"))
    return spans.groupBy(*document).agg(F.sort_array(F.collect_list(span)).alias("spans")).drop("row_id")
