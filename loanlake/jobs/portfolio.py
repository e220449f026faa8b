"""Loan book jobs: repricing, cash flow, affordability, borrowing history and connected borrowers.

A customer may hold a large share of all loans.  Jobs that look at a
customer's other loans therefore first reduce them to one row per day, which
bounds a customer's rows by the calendar, run their windows on those, and join
the result back on customer and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import month_start
from ..functions.repayment import instalment, is_finite, monthly_rate, repayable, share_owed
from ..operators.asof import asof_join
from ..operators.components import connected_components
from ..operators.skew import split_hot_join
from ..sources.lake import stored
from . import inputs

# Last month that a date can name, counted in months.
LAST_MONTH = 9999 * 12 + 12


def portfolio_rate_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and median interest rate per month, currency and term, and their change on the month before.

    The change is NULL when the calendar month before has no loan.
    """
    loans = inputs.loans(spark, tables_dir).where(F.col("date").isNotNull() & is_finite("interest_rate"))
    monthly = loans.groupBy(month_start("date").alias("month"), "currency_type", "payment_period").agg(
        F.count(F.lit(1)).alias("loans"),
        F.avg("interest_rate").alias("mean_rate"),
        F.median("interest_rate").alias("median_rate"),
    )
    w = Window.partitionBy("currency_type", "payment_period").orderBy("month")
    follows = F.add_months(F.lag("month").over(w), 1) == F.col("month")
    return monthly.select("*", *[
        F.when(follows, F.col(f"{kind}_rate") - F.lag(f"{kind}_rate").over(w)).alias(f"{kind}_change")
        for kind in ("mean", "median")])


def portfolio_repayment_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Principal and interest due, and the balance left, per month and currency.

    Instalments are proportional to the amount, so loans of equal start
    month, currency, term and rate are added up before they are spread over
    their months.
    """
    loans = repayable(inputs.loans(spark, tables_dir))
    loans = loans.where(F.year("date") * 12 + F.month("date") + F.col("payment_period") <= LAST_MONTH)
    alike = loans.groupBy(month_start("date").alias("month"), "currency_type", "payment_period", "interest_rate").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("loan_amount").alias("amount"))
    due = alike.withColumn("paid", F.explode(F.sequence(F.lit(1), "payment_period")))
    before, after = share_owed(F.col("paid") - 1), share_owed(F.col("paid"))
    return due.groupBy(F.add_months("month", F.col("paid")).alias("due_month"), "currency_type").agg(
        F.sum("loans").alias("instalments"),
        F.sum(F.col("amount") * (before - after)).alias("principal_due"),
        F.sum(F.col("amount") * before * monthly_rate()).alias("interest_due"),
        F.sum(F.col("amount") * after).alias("balance_left"),
    )


def loan_affordability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loan with the instalments its borrower then paid on all running loans, against the salary known then.

    Running totals add what starts and subtract what ends, in double
    precision: they are exact to about 1e-15 of the customer's largest total.
    """
    loans = repayable(inputs.loans(spark, tables_dir)).where(F.col("customer_id").isNotNull()).select(
        "date", "customer_id", "loan_amount", instalment().alias("instalment"),
        F.add_months("date", F.col("payment_period")).alias("end"))
    changes = loans.select("customer_id", F.explode(F.array(
        F.struct(F.col("date").alias("day"), F.lit(1).alias("loans"), F.col("instalment").alias("paid")),
        F.struct(F.col("end").alias("day"), F.lit(-1).alias("loans"), (-F.col("instalment")).alias("paid")),
    )).alias("c")).groupBy("customer_id", "c.day").agg(
        F.sum("c.loans").alias("loans"), F.sum("c.paid").alias("paid"), F.max("c.loans").alias("starts"))
    w = Window.partitionBy("customer_id").orderBy("day")
    running = changes.select("customer_id", "day", "starts", F.sum("loans").over(w).alias("running_loans"),
                             F.sum("paid").over(w).alias("running_instalments")).where("starts = 1").drop("starts")
    known = asof_join(running, inputs.risk(spark, tables_dir), "customer_id", "day", "date", ["monthly_salary"])
    burden = F.when(F.col("monthly_salary") > 0, F.col("running_instalments") / F.col("monthly_salary"))
    return loans.join(known.withColumnRenamed("day", "date"), ["customer_id", "date"]).select(
        "date", "customer_id", "loan_amount", "instalment", "running_loans", "running_instalments",
        "monthly_salary", burden.alias("burden"))


def loan_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loan with what its borrower had borrowed on earlier days.

    Loans without a date or a customer have NULL features and count for no
    other loan.
    """
    loans = inputs.loans(spark, tables_dir).select("date", "customer_id", "currency_type", "loan_amount")
    daily = loans.where(F.col("date").isNotNull() & F.col("customer_id").isNotNull()).groupBy(
        F.col("customer_id").alias("borrower"), F.unix_date("date").alias("day"), F.col("currency_type").alias("currency"),
    ).agg(F.count(F.lit(1)).alias("loans"), F.sum(F.when(is_finite("loan_amount"), F.col("loan_amount"))).alias("amount"))
    of_customer = Window.partitionBy("borrower").orderBy("day")
    of_currency = Window.partitionBy("borrower", "currency").orderBy("day")
    earlier = of_customer.rangeBetween(Window.unboundedPreceding, -1)

    def loans_within(days: int):
        return F.coalesce(F.sum("loans").over(of_customer.rangeBetween(-days, -1)), F.lit(0))

    history = daily.select(
        "borrower", "day", "currency",
        F.coalesce(F.sum("loans").over(earlier), F.lit(0)).alias("prior_loans"),
        loans_within(90).alias("loans_90d"),
        loans_within(365).alias("loans_365d"),
        F.sum("amount").over(of_currency.rangeBetween(-365, -1)).alias("amount_365d"),
        (F.col("day") - F.max("day").over(earlier)).alias("days_since_last"),
    )
    same_day = ((F.col("customer_id") == F.col("borrower")) & (F.unix_date("date") == F.col("day"))
                & F.col("currency_type").eqNullSafe(F.col("currency")))
    return loans.join(history, same_day, "left").drop("borrower", "day", "currency")


def contact_details(customers: DataFrame) -> DataFrame:
    """(customer_id, contact): each customer's email, address and phone in the form in which they are compared."""
    contact = F.explode(F.array(
        F.concat(F.lit("email:"), F.nullif(F.lower(F.trim("email")), F.lit(""))),
        F.concat(F.lit("address:"), F.nullif(F.lower(F.trim("customer_address")), F.lit(""))),
        F.concat(F.lit("phone:"), F.nullif(F.replace("phone_number", F.lit(" "), F.lit("")), F.lit(""))),
    ))
    return customers.select("customer_id", contact.alias("contact")).where("contact is not null")


def connected_customers(customers: DataFrame) -> DataFrame:
    """(customer_id, group_id) of customers linked, directly or through others, by a shared email, phone or address.

    Customers that share nothing are left out.  Each shared contact links its
    customers to the least of them, not all to each other.
    """
    contacts = stored(contact_details(customers), "contacts")
    shared = contacts.groupBy("contact").agg(F.min("customer_id").alias("least"), F.max("customer_id").alias("most"))
    links = split_hot_join(contacts, shared.where("least != most").drop("most"), "contact", "inner")
    return connected_components(links.select("customer_id", "least")).withColumnsRenamed(
        {"node": "customer_id", "component": "group_id"})


def connected_borrower_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total borrowing per currency of each group of customers connected by contact details.

    A borrower without connections is a group alone.
    """
    groups = connected_customers(inputs.customers_now(spark, tables_dir))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("customers"))
    borrowers = inputs.loans(spark, tables_dir).where(F.col("customer_id").isNotNull()).groupBy(
        "customer_id", "currency_type").agg(F.count(F.lit(1)).alias("loans"), F.sum("loan_amount").alias("total_amount"))
    exposure = borrowers.join(groups, "customer_id", "left").groupBy(
        F.coalesce("group_id", "customer_id").alias("group_id"), "currency_type",
    ).agg(F.count(F.lit(1)).alias("borrowers"), F.sum("loans").alias("loans"), F.sum("total_amount").alias("total_amount"))
    return exposure.join(sizes, "group_id", "left").select(
        "group_id", "currency_type", F.coalesce("customers", F.lit(1)).alias("customers"),
        "borrowers", "loans", "total_amount")


BORROWING_HABITS = ["ln(earlier_loans)", "ln(1 + loans_90d)", "ln(1 + loans_365d)", "ln(days_since_last)", "ln(days_since_first)"]


def borrowing_habits(loans: DataFrame, day: dt.date, horizon: int) -> DataFrame:
    """Per customer with a loan before ``day``: features of those loans, and whether one follows within the horizon."""
    ago = F.datediff(F.lit(day), "date")
    per_customer = loans.where(ago > -horizon).groupBy("customer_id").agg(
        F.count_if(ago > 0).alias("earlier_loans"),
        F.count_if(ago.between(1, 90)).alias("loans_90d"),
        F.count_if(ago.between(1, 365)).alias("loans_365d"),
        F.min(F.when(ago > 0, ago)).alias("days_since_last"),
        F.max(ago).alias("days_since_first"),
        (F.min(ago) <= 0).alias("borrowed"),
    ).where("earlier_loans > 0")
    habits = F.array(*[F.expr(e).cast("double") for e in BORROWING_HABITS])
    return per_customer.select("customer_id", "earlier_loans", "borrowed", habits.alias("habits"))


def repeat_borrowing_forecast(spark: SparkSession, tables_dir: str, cut_off: dt.date = dt.date(2024, 10, 1),
                              horizon: int = 90) -> DataFrame:
    """Each earlier borrower's chance of another loan within ``horizon`` days of ``cut_off``, and the outcome.

    A logistic regression learns from the same features one horizon earlier,
    when the outcome was already known at the cut-off.  If all customers then
    behaved alike, or there were none, everyone gets their smoothed share.
    """
    loans = inputs.loans(spark, tables_dir).select("customer_id", "date").where("customer_id is not null and date is not null")
    past = stored(borrowing_habits(loans, cut_off - dt.timedelta(days=horizon), horizon), "habits")
    now = borrowing_habits(loans, cut_off, horizon)
    customers, borrowed = past.agg(F.count(F.lit(1)), F.count_if("borrowed")).first()
    if borrowed in (0, customers):
        return now.select("customer_id", "earlier_loans", F.lit((borrowed + 1) / (customers + 2)).alias("score"), "borrowed")
    columns = [f"habit_{i}" for i in range(len(BORROWING_HABITS))]
    vectors = VectorAssembler(inputCols=columns, outputCol="features")

    def with_features(df: DataFrame) -> DataFrame:
        return vectors.transform(df.select("*", *[F.col("habits")[i].alias(c) for i, c in enumerate(columns)]))

    model = LogisticRegression(labelCol="label", regParam=1e-3, tol=1e-9).fit(
        with_features(past).withColumn("label", F.col("borrowed").cast("double")))
    return model.transform(with_features(now)).select(
        "customer_id", "earlier_loans", vector_to_array("probability")[1].alias("score"), "borrowed")
