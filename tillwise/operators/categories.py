"""Categories for products that have none, learned from the names of those that do.

The words of a name are evidence for each category in which they occur (naive Bayes with
additive smoothing). Counts are kept per word and category, so nothing grows with the number
of products beyond one aggregation, and equal names always get equal categories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.text import collapse_space_lower, strip_outer_space

#: Count added to every word in every category.
SMOOTHING = 0.1


def _filled(text: str) -> Column:
    """The text without outer white space; null if nothing is left."""
    return F.nullif(strip_outer_space(text), F.lit(""))


def _words(name: str) -> Column:
    """Distinct words of a name in lower case; a name of signs only is one word."""
    words = F.filter(F.split(F.lower(F.col(name)), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")
    return F.array_distinct(F.when(F.size(words) > 0, words).otherwise(F.array(collapse_space_lower(name))))


def fitting_categories(products: DataFrame) -> DataFrame:
    """``product_id``, ``name`` and the best ``category`` of every named product without a category.

    Spellings of a category that differ in case or outer white space are one; the most frequent is
    returned (ties: the first in code point order). A name that shares no word with the rest of the
    catalog gets the largest category. The result is null only if no product has a category.
    """
    rows = products.select(F.col("id").alias("product_id"), "name", _filled("category").alias("_spelling"),
                           _filled("name").isNotNull().alias("_named"))
    forms = (rows.where("_spelling is not null").groupBy(F.lower("_spelling").alias("key"), "_spelling")
             .agg(F.count("*").alias("n")))
    categories = forms.groupBy("key").agg(F.sum("n").alias("products"),
                                          F.min(F.struct(-F.col("n"), "_spelling"))["_spelling"].alias("category"))
    counts = (rows.where("_spelling is not null and _named")
              .select(F.lower("_spelling").alias("key"), F.explode(_words("name")).alias("word"))
              .groupBy("word", "key").agg(F.count("*").alias("n")))
    vocabulary = F.col("_vocabulary") * SMOOTHING
    totals = (counts.groupBy("key").agg(F.sum("n").alias("_words"))
              .join(F.broadcast(counts.agg(F.count_distinct("word").alias("_vocabulary"))))  # one row
              .join(categories, "key")
              .select("key", "category", F.log("products").alias("_prior"),
                      F.log(SMOOTHING / (F.col("_words") + vocabulary)).alias("_absent")))
    missing = rows.where("_spelling is null and _named").select("product_id", "name")
    names = missing.select("name").distinct().withColumn("words", _words("name"))
    evidence = (names.select("name", F.size("words").alias("size"), F.explode("words").alias("word")).join(counts, "word")
                .groupBy("name", "size", "key").agg(F.sum(F.log(F.col("n") / SMOOTHING + 1)).alias("_present")))
    score = F.round(F.col("_prior") + F.col("size") * F.col("_absent") + F.col("_present"), 9)
    best = (evidence.join(totals, "key").groupBy("name")
            .agg(F.min(F.struct((-score).alias("score"), "key", "category"))["category"].alias("_best")))
    largest = categories.agg(F.min(F.struct(-F.col("products"), "key", "category"))["category"].alias("_largest"))
    return (missing.join(best, "name", "left").join(F.broadcast(largest))  # one row
            .select("product_id", "name", F.coalesce("_best", "_largest").alias("category")))
