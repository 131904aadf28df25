"""Customer identity resolution by fuzzy name matching or transitively shared email addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import sum_amounts, cast_amounts_to_double
from orderlake.functions.text import strip
from orderlake.operators.components import connected_components
from orderlake.operators.edit_pairs import find_single_edit_pairs
from orderlake.operators.joins import lookup_join, salted_join, salt_count
from orderlake.plans.cleaning import all_not_null
from orderlake.plans.marts import revenue
from orderlake.schemas import UNKNOWN
from orderlake.session import materialize


def find_similar_accounts(accounts: DataFrame) -> DataFrame:
    """Return all pairs of accounts in the same city whose names are within edit distance 1, ignoring case.

    Distinct names are matched first and only the matches are joined back to accounts, which avoids generating
    account pairs for names that do not match.
    """
    normalized_accounts = materialize(
        accounts.filter(~F.col("city").isin("", UNKNOWN))
        .select(
            "customer_id",
            "email",
            F.lower("city").alias("block"),
            F.lower(strip("customer_name")).alias("text"),
        )
        .filter("text <> ''")
    )
    distinct_names = materialize(
        normalized_accounts.groupBy("block", "text").agg(
            F.min("customer_id").alias("id"), F.count("*").alias("holders")
        )
    )
    keyed_accounts = lookup_join(
        normalized_accounts, distinct_names, ["block", "text"], "inner"
    ).select("id", "customer_id", "email", "holders")
    name_matches = (
        find_single_edit_pairs(distinct_names)
        .withColumn("name_distance", F.lit(1))
        .union(distinct_names.filter("holders > 1").select("id", "id", F.lit(0)))
        .join(
            distinct_names.select(
                F.col("id").alias("id_b"), salt_count(F.col("holders")).alias("salts")
            ),
            "id_b",
        )
    )
    # Repartition to spread out accounts with a common name before each is replicated once per salt.
    accounts_a = lookup_join(
        keyed_accounts.drop("holders").toDF("id_a", "a", "email_a"),
        name_matches,
        ["id_a"],
        "inner",
    )
    accounts_a = accounts_a.repartition(
        int(accounts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "a"
    )
    accounts_b = keyed_accounts.withColumn(
        "holders", salt_count(F.col("holders"))
    ).toDF("id_b", "b", "email_b", "salts")
    return (
        salted_join(accounts_b, accounts_a, ["id_b"], spread_by="b")
        .filter("name_distance = 1 OR a < b")
        .selectExpr(
            "least(a, b) AS customer_a",
            "greatest(a, b) AS customer_b",
            "name_distance",
            "(email_a = email_b AND email_a <> '') IS TRUE AS same_email",
        )
    )


def resolve_identities(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Map each account to an identity and its revenue, transitively linking accounts that ever used the same email."""
    customer_emails = materialize(
        customers.filter(all_not_null(["customer_id"]))
        .select("customer_id", "email")
        .distinct()
    )
    # Link each account to the lowest customer id with that email, connecting them all without pairwise edges.
    min_id_by_email = (
        customer_emails.filter("email <> ''")
        .groupBy("email")
        .agg(F.min("customer_id").alias("holder"))
    )
    components = connected_components(
        lookup_join(customer_emails, min_id_by_email, ["email"], "inner").select(
            "customer_id", "holder"
        )
    )

    accounts = materialize(
        customer_emails.select("customer_id")
        .distinct()
        .join(components.toDF("customer_id", "root"), "customer_id", "left")
        .join(
            sales.groupBy("customer_id").agg(revenue().alias("spent")),
            "customer_id",
            "left",
        )
        .select(
            "customer_id",
            F.coalesce("root", "customer_id").alias("identity_id"),
            "spent",
        )
    )
    identity_totals = accounts.groupBy("identity_id").agg(
        F.count("*").alias("accounts"), sum_amounts("spent").alias("identity_revenue")
    )
    return cast_amounts_to_double(
        lookup_join(accounts.drop("spent"), identity_totals, ["identity_id"], "inner")
    )
