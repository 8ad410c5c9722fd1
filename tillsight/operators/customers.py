"""Customer listings, search, profile card and demographic distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.cleaning import current_segments
from tillsight.functions.columns import contains_ci, full_name, year_month


def _top(df: DataFrame, order: list, limit: int | None) -> DataFrame:
    df = df.orderBy(*order)
    return df.limit(limit) if limit is not None else df


def customer_list(customers: DataFrame, limit: int | None = 100) -> DataFrame:
    """Most recently registered customers first, with full name, gender, age and year."""
    top = _top(customers, [F.col("registrationdate").desc_nulls_first(), F.col("customerid").asc()], limit)
    return top.select("customerid", full_name().alias("fullname"), "gender", "age",
                      F.year("registrationdate").alias("registrationyear"))


CUSTOMER_LIST_SQL = """
SELECT customerid, firstname || ' ' || lastname AS fullname, gender, age,
       CAST(year(registrationdate) AS INTEGER) AS registrationyear
FROM customers
ORDER BY registrationdate DESC NULLS FIRST, customerid
LIMIT 100
"""


def customers_by_demographic(customers: DataFrame, gender: str = "Male", lo: int = 30, hi: int = 50,
                             limit: int | None = 100) -> DataFrame:
    """Customers of one gender within an inclusive age range, youngest first."""
    hits = customers.where((F.col("gender") == F.lit(gender)) & F.col("age").between(lo, hi))
    top = _top(hits, [F.col("age").asc(), F.col("customerid").asc()], limit)
    return top.select("customerid", full_name().alias("fullname"), "age", "email", "phone")


CUSTOMERS_BY_DEMOGRAPHIC_SQL = """
SELECT customerid, firstname || ' ' || lastname AS fullname, age, email, phone
FROM customers
WHERE gender = 'Male' AND age BETWEEN 30 AND 50
ORDER BY age, customerid
LIMIT 100
"""


_PROFILE_COLUMNS = ["customerid", "fullname", "email", "phone", "gender", "age", "registrationdate",
                    "segmentlabel", "purchasefrequency", "averagespending", "recencyofpurchase"]


def customer_search(customers: DataFrame, segmentation: DataFrame, metrics: DataFrame,
                    term: str = "ra", limit: int | None = 20) -> DataFrame:
    """Customers whose first name, last name or email contains ``term`` (any case).

    Each field is searched on its own, so a "first last" term does not match across them.
    """
    hits = customers.where(contains_ci("firstname", term) | contains_ci("lastname", term)
                           | contains_ci("email", term))
    top = _top(hits, [F.col("customerid").asc()], limit).withColumn("fullname", full_name())
    seg = current_segments(segmentation.join(top.select("customerid"), "customerid", "left_semi"))
    bm = metrics.select("customerid", "purchasefrequency", "averagespending", "recencyofpurchase")
    out = (top.join(seg.select("customerid", "segmentlabel"), "customerid", "left")
           .join(bm, "customerid", "left"))
    return out.select(*_PROFILE_COLUMNS).orderBy("customerid")


_CURRENT_SEGMENT_CTE = """cs AS (
  SELECT * FROM segmentation_results
  QUALIFY row_number() OVER (PARTITION BY customerid
                             ORDER BY segmentationdate DESC, segmentationid DESC) = 1)"""

CUSTOMER_SEARCH_SQL = f"""
WITH {_CURRENT_SEGMENT_CTE},
m AS (
  SELECT * FROM customers
  WHERE contains(lower(firstname), 'ra') OR contains(lower(lastname), 'ra') OR contains(lower(email), 'ra')
  ORDER BY customerid LIMIT 20)
SELECT m.customerid, m.firstname || ' ' || m.lastname AS fullname, m.email, m.phone, m.gender, m.age,
       m.registrationdate, cs.segmentlabel, bm.purchasefrequency, bm.averagespending, bm.recencyofpurchase
FROM m LEFT JOIN cs ON cs.customerid = m.customerid
LEFT JOIN behavioral_metrics bm ON bm.customerid = m.customerid
ORDER BY m.customerid
"""


def customer_profile(customers: DataFrame, segmentation: DataFrame, metrics: DataFrame,
                     customerid: int) -> DataFrame:
    """One customer's card: contact data, current segment, metrics, and whether lapsing.

    ``lapsing`` flags more than 90 days since the last purchase (NULL when unknown).
    """
    person = customers.where(F.col("customerid") == F.lit(customerid)).withColumn("fullname", full_name())
    seg = current_segments(segmentation.where(F.col("customerid") == F.lit(customerid))).select(
        "customerid", "segmentlabel")
    bm = metrics.where(F.col("customerid") == F.lit(customerid)).select(
        "customerid", "purchasefrequency", "averagespending", "recencyofpurchase")
    out = person.join(seg, "customerid", "left").join(bm, "customerid", "left")
    return out.select(*_PROFILE_COLUMNS, (F.col("recencyofpurchase") > 90).alias("lapsing"))


def customer_profile_sql(customerid: int | str) -> str:
    """DuckDB text of the profile card; ``customerid`` is a number or a scalar SQL expression."""
    return f"""
WITH {_CURRENT_SEGMENT_CTE}
SELECT c.customerid, c.firstname || ' ' || c.lastname AS fullname, c.email, c.phone, c.gender, c.age,
       c.registrationdate, cs.segmentlabel, bm.purchasefrequency, bm.averagespending, bm.recencyofpurchase,
       bm.recencyofpurchase > 90 AS lapsing
FROM customers c LEFT JOIN cs ON cs.customerid = c.customerid
LEFT JOIN behavioral_metrics bm ON bm.customerid = c.customerid
WHERE c.customerid = {customerid}
"""


def recent_customers(customers: DataFrame, limit: int | None = 10) -> DataFrame:
    """Most recently added customers: highest id first."""
    top = _top(customers, [F.col("customerid").desc()], limit)
    return top.select("customerid", full_name().alias("name"), "email", "gender", "age", "registrationdate")


RECENT_CUSTOMERS_SQL = """
SELECT customerid, firstname || ' ' || lastname AS name, email, gender, age, registrationdate
FROM customers ORDER BY customerid DESC LIMIT 10
"""


def customer_count(customers: DataFrame) -> DataFrame:
    """Number of customers, as column ``v``."""
    return customers.agg(F.count(F.lit(1)).alias("v"))


CUSTOMER_COUNT_SQL = "SELECT count(*) AS v FROM customers"

# Age bands by inclusive upper bound; younger ages fall in the first band and NULL ages
# in the last one.
AGE_BANDS = [(25, "18-25"), (35, "26-35"), (45, "36-45"), (55, "46-55"), (65, "56-65")]
AGE_BAND_OPEN = "65+"


def age_band(age: str = "age"):
    expr = None
    for upper, label in AGE_BANDS:
        cond = F.col(age) <= upper
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(AGE_BAND_OPEN))


def age_distribution(customers: DataFrame) -> DataFrame:
    """Customers per age band, bands in ascending text order."""
    return (customers.groupBy(age_band().alias("agegroup"))
            .agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy("agegroup"))


AGE_DISTRIBUTION_SQL = """
SELECT CASE WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '26-35' WHEN age <= 45 THEN '36-45'
            WHEN age <= 55 THEN '46-55' WHEN age <= 65 THEN '56-65' ELSE '65+' END AS agegroup,
       count(*) AS cnt
FROM customers GROUP BY 1 ORDER BY 1
"""


def gender_distribution(customers: DataFrame) -> DataFrame:
    """Customers per stored gender value; NULL is one more value."""
    return customers.groupBy("gender").agg(F.count(F.lit(1)).alias("cnt"))


GENDER_DISTRIBUTION_SQL = "SELECT gender, count(*) AS cnt FROM customers GROUP BY gender"


def new_customers_monthly(customers: DataFrame) -> DataFrame:
    """Registrations per 'YYYY-MM' month, ascending; unknown dates form a last NULL row."""
    return (customers.groupBy(year_month("registrationdate").alias("month"))
            .agg(F.count(F.lit(1)).alias("new_customers"))
            .orderBy(F.col("month").asc_nulls_last()))


NEW_CUSTOMERS_MONTHLY_SQL = """
SELECT strftime(registrationdate, '%Y-%m') AS month, count(*) AS new_customers
FROM customers GROUP BY 1 ORDER BY 1 NULLS LAST
"""


# The profile card of the smallest customer id, as the standard report set shows it.
FIRST_CUSTOMER_PROFILE_SQL = customer_profile_sql("(SELECT min(customerid) FROM customers)")
