"""Predict a product's category from the tokens in its name."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.dedupe import keep_first
from orderlake.operators.joins import lookup_join


def predict_categories(products_df: DataFrame) -> DataFrame:
    """Return each product's ``category`` and its leave-one-out ``predicted_category``.

    Each token votes for a category with the cube of that category's share of the products containing the token,
    so one discriminative token outweighs several ambiguous ones. The model is count-based: subtracting a product's
    own contribution gives exact leave-one-out predictions in a single pass. Names with no known token fall back to
    the most frequent category among the other products.
    """
    tokens = F.array_distinct(
        F.regexp_extract_all(F.lower(F.upper("product_name")), F.lit(r"[\pL\pN]+"), 0)
    )
    tokens_df = products_df.select(
        "product_id", "category", F.explode(tokens).alias("word")
    )
    counts_df = (
        tokens_df.dropna(subset=["category"])
        .groupBy("word", F.col("category").alias("predicted_category"))
        .agg(F.count("*").alias("in_category"))
        .withColumn("in_all", F.sum("in_category").over(Window.partitionBy("word")))
    )
    votes_df = (
        lookup_join(tokens_df, counts_df, ["word"], "inner")
        .withColumns(
            {
                "in_category": F.expr(
                    "in_category - int(category <=> predicted_category)"
                ),
                "in_all": F.expr("in_all - int(category IS NOT NULL)"),
            }
        )
        .filter("in_category > 0")
        .groupBy("product_id", "predicted_category")
        .agg(F.expr("sum(bigint(1e9 * pow(in_category / (in_all + 1), 3))) AS votes"))
    )
    top_category_df = keep_first(
        votes_df, ["product_id"], [F.desc("votes"), "predicted_category"]
    )
    prediction = F.coalesce(
        "predicted_category",
        F.when(F.isnotnull("product_name"), _leave_one_out_mode(products_df)),
    )
    joined_df = products_df.join(top_category_df, "product_id", "left")
    return joined_df.select(
        "product_id", "category", prediction.alias("predicted_category")
    )


def _leave_one_out_mode(products_df: DataFrame) -> Column:
    """Return the most frequent category, excluding the current row. Only the top two categories can qualify."""
    counts_df = (
        products_df.dropna(subset=["product_name", "category"])
        .groupBy("category")
        .count()
    )
    candidates = [F.lit(None).cast("struct<fewer: long, name: string>")]
    for name, count in counts_df.orderBy(F.desc("count"), "category").take(2):
        adjusted_count = count - F.col("category").eqNullSafe(name).cast("long")
        candidates.append(
            F.when(
                adjusted_count > 0,
                F.struct((-adjusted_count).alias("fewer"), F.lit(name).alias("name")),
            )
        )
    return F.array_min(F.array(*candidates))["name"]


def compute_holdout_accuracy(predictions_df: DataFrame) -> float | None:
    """Return the accuracy over products that have both a category and a prediction."""
    return predictions_df.selectExpr("avg(int(category = predicted_category))").first()[
        0
    ]
