"""One row per customer out of the tables that mention customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.expressions import clean_double
from tablelens.functions.ranks import column_percentiles

TIERS = ("Tier 1 (Bottom)", "Tier 2", "Tier 3", "Tier 4 (Top)")


def customer_values(roster: DataFrame, purchases: DataFrame, loans: DataFrame, referrals: DataFrame) -> DataFrame:
    """What each customer of the roster has bought, borrowed and referred, with a value tier by the quartiles of spending.

    Repeated rows count once: purchases, loans and referred customers are first reduced to their own keys, which also
    spreads a customer with very many rows over tasks. Customers without purchases, loans or referrals have counts of 0.
    Spending skips missing and infinite amounts, includes refunds, and is NULL, as is the tier, where no amount is left.
    """
    amount = clean_double(purchases, "purchase_amount")
    finite = F.when(F.abs(amount) != float("inf"), amount)
    bought = (
        purchases.where("purchase_id IS NOT NULL").groupBy("customer_id", "purchase_id")
        .agg(F.max(finite).alias("amount"), F.max("purchase_ts").alias("at"))
        .groupBy("customer_id").agg(
            F.count("*").alias("purchases"), F.round(F.sum("amount"), 2).alias("amount_sum"),
            F.avg("amount").alias("amount_mean"), F.max("at").alias("last_purchase"))
    )
    borrowed = (
        loans.where("loan_id IS NOT NULL").groupBy("customer_id", "loan_id").agg(F.max("is_fraud").alias("fraud"))
        .groupBy("customer_id").agg(F.count("*").alias("loans"), F.count_if("fraud").alias("fraud_loans"))
    )
    referred = (
        referrals.where("src_customer_id != dst_customer_id").select("src_customer_id", "dst_customer_id").distinct()
        .groupBy(F.col("src_customer_id").alias("customer_id")).agg(F.count("*").alias("referred"))
    )
    values = roster.select("customer_id").distinct()
    for part in (bought, borrowed, referred):
        values = values.join(part, "customer_id", "left")
    values = values.na.fill(0, ["purchases", "loans", "fraud_loans", "referred"])
    spent = F.col("amount_sum")
    edges = column_percentiles(values, {"amount_sum": spent}, [0.25, 0.5, 0.75])["amount_sum"]
    tier = F.when(spent.isNotNull(), F.lit(TIERS[-1]))
    for edge, name in reversed(list(zip(edges, TIERS, strict=False))):
        tier = F.when(spent <= F.lit(edge), F.lit(name)).otherwise(tier)
    return values.select("customer_id", "purchases", "amount_sum", "amount_mean", "last_purchase", "loans", "fraud_loans", "referred", tier.alias("tier"))
