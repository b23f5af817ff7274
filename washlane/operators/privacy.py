"""Customer extracts that leave the house."""

from __future__ import annotations

import secrets
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from washlane.functions.calendar import as_date, date_lit

TRAITS = ("province_id", "city_id", "age_band", "gender")


def anonymised_customers(customer: DataFrame, city: DataFrame, subscription: DataFrame, as_of, least: int = 10,
                         secret: str | None = None) -> DataFrame:
    """(pseudonym, province_id, city_id, age_band, gender, subscriptions), no combination of traits held by fewer than ``least``.

    Small groups first lose their city; people who are still in a small group are
    left out. The pseudonym is a hash keyed with ``secret``: extracts made with the
    same secret can be linked. Without one each call draws its own. The secret is
    part of the query plan, so event logs that show plans must be kept as safe.
    """
    key, day = secret or secrets.token_hex(32), as_date(as_of)
    born = F.col("date_of_birth")
    had_birthday = (F.month(born) * 100 + F.dayofmonth(born)) <= day.month * 100 + day.day
    decade = F.floor((day.year - F.year(born) - F.when(had_birthday, 0).otherwise(1)) / 10) * 10
    sex = F.upper(F.trim("gender"))
    places = city.select(F.col("city_id").alias("_city"), "province_id")
    people = customer.join(places, F.col("city_id") == F.col("_city"), "left").select(
        "customer_id", "province_id", F.col("_city").alias("city_id"),
        F.when(born <= date_lit(day), F.format_string("%d-%d", decade, decade + 9)).alias("age_band"),
        F.when(sex.isin("M", "F"), sex).alias("gender"))

    # both rounds are decided on the groups' sizes, which are few, and then looked up
    groups = people.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("n")).withColumn("_city", F.when(F.col("n") >= least, F.col("city_id")))
    shown = groups.groupBy("province_id", "_city", "age_band", "gender").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    groups = groups.alias("g").join(shown.alias("s"), _same("g", "s", "province_id", "_city", "age_band", "gender"), "left_semi")
    counts = subscription.groupBy("customer_id").agg(F.count(F.lit(1)).alias("subscriptions"))
    return (people.alias("p").join(groups.alias("g"), _same("p", "g", *TRAITS)).join(counts.alias("c"), F.col("p.customer_id") == F.col("c.customer_id"), "left")
            .select(F.sha2(F.concat_ws(":", F.lit(key), F.col("p.customer_id")), 256).alias("pseudonym"), "p.province_id",
                    F.col("g._city").alias("city_id"), "p.age_band", "p.gender", F.coalesce("subscriptions", F.lit(0)).alias("subscriptions")))


def _same(left: str, right: str, *columns: str) -> Column:
    """Equal in all ``columns``, where NULL equals NULL."""
    return reduce(and_, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns])
