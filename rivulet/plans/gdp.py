"""Exploratory questions over the yearly country GDP table.

Each question is a small declarative plan: filters and projections reach the
Parquet scan, distincts aggregate partially before the shuffle, and sorted
limits run as per-partition top-k.  ``GDP_*_SQL`` constants state the same
questions in plain SQL over a view named ``country_gdp``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.relational import bottom_k, top_k
from rivulet.sources.schemas import COUNTRY_GDP
from rivulet.sources.tables import read_table, sql_over_views


def load_gdp(spark: SparkSession, base_dir: str) -> DataFrame:
    """The GDP table read with its declared schema."""
    return read_table(spark, base_dir, "country_gdp", COUNTRY_GDP)




def name_length(df: DataFrame) -> DataFrame:
    return df.select("Country", "Year",
                     F.length(F.col("Country")).alias("name_length"),
                     F.substring(F.col("Country"), 1, 3).alias("name_prefix"))


def year_below(df: DataFrame, in_year: int = 2000, below: float = 3.5e10) -> DataFrame:
    return df.where((F.col("Year") == in_year) & (F.col("GDP") < below)).select("Country", "Year", "GDP")


def s_without_a(df: DataFrame) -> DataFrame:
    return df.where(F.col("Country").like("S%") & ~F.col("Country").like("%a%")).select("Country").distinct()


def country_year_range(df: DataFrame, name: str = "Vietnam", lo: int = 2005,
                       hi: int = 2010) -> DataFrame:
    return df.where((F.col("Country") == name) & F.col("Year").between(lo, hi)).select("Year", "GDP")


def country_series(df: DataFrame, name: str = "Nepal") -> DataFrame:
    return df.where(F.col("Country") == name).select("Year", "GDP")


def below_threshold(df: DataFrame, below: float = 1.0e10) -> DataFrame:
    return df.where(F.col("GDP") < below).select("Country", "Year")


def in_list_year(df: DataFrame, names=("Nepal", "India"), in_year: int = 2000) -> DataFrame:
    return df.where(F.col("Country").isin(list(names)) & (F.col("Year") == in_year)).select("Country", "GDP")


def in_list_flag(df: DataFrame, names=("Pakistan", "India")) -> DataFrame:
    return (df.select("Country").distinct()
            .select("Country", F.col("Country").isin(list(names)).alias("in_list")))


def short_names(df: DataFrame, shorter_than: int = 5) -> DataFrame:
    return df.where(F.length(F.col("Country")) < shorter_than).distinct()


def names_ending(df: DataFrame, suffix: str = "l") -> DataFrame:
    return df.where(F.col("Country").endswith(suffix)).distinct()


def names_starting(df: DataFrame, prefix: str = "United") -> DataFrame:
    return df.where(F.col("Country").startswith(prefix)).select("Country").distinct()


def above_reference(df: DataFrame, ref_country: str = "Germany", ref_year: int = 2015,
                    in_year: int = 2010) -> DataFrame:
    """Countries whose GDP in ``in_year`` exceeds one reference row's GDP.

    The reference value is an uncorrelated scalar subquery: Spark evaluates it
    once, fails if it returns more than one row, and yields null (so no rows)
    when it returns none.
    """
    ref = df.where((F.col("Country") == ref_country) & (F.col("Year") == ref_year)).select("GDP")
    return (df.where((F.col("Year") == in_year) & (F.col("GDP") > ref.scalar()))
            .select("Country").distinct())


def top_year(df: DataFrame, in_year: int = 2015, k: int = 4) -> DataFrame:
    return top_k(df.where(F.col("Year") == in_year), ["GDP"], k, ties=["Country"])


def lowest_positive(df: DataFrame, k: int = 3) -> DataFrame:
    return bottom_k(df.where(F.col("GDP") > 0), ["GDP"], k, ties=["Country", "Year"])


def shortest_names(df: DataFrame, k: int = 10) -> DataFrame:
    names = (df.select("Country").distinct()
             .select("Country", F.length(F.col("Country")).alias("name_length"))
             .where(F.col("name_length") >= 1))
    return bottom_k(names, ["name_length"], k, ties=["Country"])


def longest_names(df: DataFrame, k: int = 4) -> DataFrame:
    rows = df.select("Country", "Year", F.length(F.col("Country")).alias("_len"))
    return top_k(rows, ["_len"], k, ties=["Country", "Year"]).select("Country", "Year")


def year_total(df: DataFrame, in_year: int = 2000) -> DataFrame:
    return df.where(F.col("Year") == in_year).agg(F.sum(F.col("GDP").cast("double")).alias("total_gdp"))


def country_average(df: DataFrame, name: str = "Chile") -> DataFrame:
    return df.where(F.col("Country") == name).agg(F.avg(F.col("GDP").cast("double")).alias("avg_gdp"))


def country_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count_distinct(F.col("Country")).alias("countries"))


def count_above(df: DataFrame, in_year: int = 2000, above: float = 30000) -> DataFrame:
    return (df.where((F.col("Year") == in_year) & (F.col("GDP") > above) & F.col("Country").isNotNull())
            .agg(F.count(F.lit(1)).alias("n")))


def pair_total(df: DataFrame, names=("India", "Pakistan"), in_year: int = 2000) -> DataFrame:
    return (df.where((F.col("Year") == in_year) & F.col("Country").isin(list(names)))
            .agg(F.sum(F.col("GDP").cast("double")).alias("total_gdp")))


def sql_session(df: DataFrame) -> DataFrame:
    """Every row of every answer, as ``(question, answer)``.

    The questions run as SQL over a view named country_gdp; ``answer`` is the answer row
    as JSON, null fields included, so answers of different columns fit one table.
    """
    answers = [sql_over_views(df.sparkSession, sql, country_gdp=df) for sql in SESSION.values()]
    rows = [answer.select(F.lit(name).alias("question"),
                          F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("answer"))
            for name, answer in zip(SESSION, answers)]
    return reduce(DataFrame.unionByName, rows)


def gdp_name_length(spark, base_dir): return name_length(load_gdp(spark, base_dir))
def gdp_year_below(spark, base_dir): return year_below(load_gdp(spark, base_dir))
def gdp_s_without_a(spark, base_dir): return s_without_a(load_gdp(spark, base_dir))
def gdp_country_year_range(spark, base_dir): return country_year_range(load_gdp(spark, base_dir))
def gdp_country_series(spark, base_dir): return country_series(load_gdp(spark, base_dir))
def gdp_below_threshold(spark, base_dir): return below_threshold(load_gdp(spark, base_dir))
def gdp_in_list_year(spark, base_dir): return in_list_year(load_gdp(spark, base_dir))
def gdp_in_list_flag(spark, base_dir): return in_list_flag(load_gdp(spark, base_dir))
def gdp_short_names(spark, base_dir): return short_names(load_gdp(spark, base_dir))
def gdp_names_ending_l(spark, base_dir): return names_ending(load_gdp(spark, base_dir))
def gdp_united_names(spark, base_dir): return names_starting(load_gdp(spark, base_dir))
def gdp_above_reference(spark, base_dir): return above_reference(load_gdp(spark, base_dir))
def gdp_top_year(spark, base_dir): return top_year(load_gdp(spark, base_dir))
def gdp_lowest_positive(spark, base_dir): return lowest_positive(load_gdp(spark, base_dir))
def gdp_shortest_names(spark, base_dir): return shortest_names(load_gdp(spark, base_dir))
def gdp_longest_names(spark, base_dir): return longest_names(load_gdp(spark, base_dir))
def gdp_year_total(spark, base_dir): return year_total(load_gdp(spark, base_dir))
def gdp_country_average(spark, base_dir): return country_average(load_gdp(spark, base_dir))
def gdp_country_count(spark, base_dir): return country_count(load_gdp(spark, base_dir))
def gdp_count_above(spark, base_dir): return count_above(load_gdp(spark, base_dir))
def gdp_pair_total(spark, base_dir): return pair_total(load_gdp(spark, base_dir))
def gdp_sql_session(spark, base_dir): return sql_session(load_gdp(spark, base_dir))


# The same questions in plain SQL over a view named country_gdp.
GDP_NAME_LENGTH_SQL = """SELECT Country, Year, CAST(length(Country) AS INTEGER) AS name_length,
  substr(Country, 1, 3) AS name_prefix FROM country_gdp"""
GDP_YEAR_BELOW_SQL = "SELECT Country, Year, GDP FROM country_gdp WHERE Year = 2000 AND GDP < 3.5e10"
GDP_S_WITHOUT_A_SQL = """SELECT DISTINCT Country FROM country_gdp
  WHERE Country LIKE 'S%' AND Country NOT LIKE '%a%'"""
GDP_COUNTRY_YEAR_RANGE_SQL = """SELECT Year, GDP FROM country_gdp
  WHERE Country = 'Vietnam' AND Year BETWEEN 2005 AND 2010"""
GDP_COUNTRY_SERIES_SQL = "SELECT Year, GDP FROM country_gdp WHERE Country = 'Nepal'"
GDP_BELOW_THRESHOLD_SQL = "SELECT Country, Year FROM country_gdp WHERE GDP < 1.0e10"
GDP_IN_LIST_YEAR_SQL = """SELECT Country, GDP FROM country_gdp
  WHERE Country IN ('Nepal', 'India') AND Year = 2000"""
GDP_IN_LIST_FLAG_SQL = """SELECT DISTINCT Country, Country IN ('Pakistan', 'India') AS in_list
  FROM country_gdp"""
GDP_SHORT_NAMES_SQL = "SELECT DISTINCT * FROM country_gdp WHERE length(Country) < 5"
GDP_NAMES_ENDING_L_SQL = "SELECT DISTINCT * FROM country_gdp WHERE Country LIKE '%l'"
GDP_UNITED_NAMES_SQL = "SELECT DISTINCT Country FROM country_gdp WHERE Country LIKE 'United%'"
GDP_ABOVE_REFERENCE_SQL = """SELECT DISTINCT Country FROM country_gdp WHERE Year = 2010 AND GDP >
  (SELECT GDP FROM country_gdp WHERE Country = 'Germany' AND Year = 2015)"""
GDP_TOP_YEAR_SQL = """SELECT * FROM country_gdp WHERE Year = 2015
  ORDER BY GDP DESC NULLS LAST, Country LIMIT 4"""
GDP_LOWEST_POSITIVE_SQL = """SELECT * FROM country_gdp WHERE GDP > 0
  ORDER BY GDP, Country, Year LIMIT 3"""
GDP_SHORTEST_NAMES_SQL = """SELECT Country, CAST(length(Country) AS INTEGER) AS name_length
  FROM (SELECT DISTINCT Country FROM country_gdp) WHERE length(Country) >= 1
  ORDER BY name_length, Country LIMIT 10"""
GDP_LONGEST_NAMES_SQL = """SELECT Country, Year FROM country_gdp
  ORDER BY length(Country) DESC, Country, Year LIMIT 4"""
GDP_YEAR_TOTAL_SQL = "SELECT sum(CAST(GDP AS DOUBLE)) AS total_gdp FROM country_gdp WHERE Year = 2000"
GDP_COUNTRY_AVERAGE_SQL = "SELECT avg(CAST(GDP AS DOUBLE)) AS avg_gdp FROM country_gdp WHERE Country = 'Chile'"
GDP_COUNTRY_COUNT_SQL = "SELECT count(DISTINCT Country) AS countries FROM country_gdp"
GDP_COUNT_ABOVE_SQL = """SELECT count(*) AS n FROM country_gdp
  WHERE Year = 2000 AND GDP > 30000 AND Country IS NOT NULL"""
GDP_PAIR_TOTAL_SQL = """SELECT sum(CAST(GDP AS DOUBLE)) AS total_gdp FROM country_gdp
  WHERE Year = 2000 AND Country IN ('India', 'Pakistan')"""

# Every question of the exploratory session, by name.
SESSION = {
    "name_length": GDP_NAME_LENGTH_SQL, "year_below": GDP_YEAR_BELOW_SQL,
    "s_without_a": GDP_S_WITHOUT_A_SQL, "country_year_range": GDP_COUNTRY_YEAR_RANGE_SQL,
    "country_series": GDP_COUNTRY_SERIES_SQL, "below_threshold": GDP_BELOW_THRESHOLD_SQL,
    "in_list_year": GDP_IN_LIST_YEAR_SQL, "in_list_flag": GDP_IN_LIST_FLAG_SQL,
    "short_names": GDP_SHORT_NAMES_SQL, "names_ending_l": GDP_NAMES_ENDING_L_SQL,
    "united_names": GDP_UNITED_NAMES_SQL, "above_reference": GDP_ABOVE_REFERENCE_SQL,
    "top_year": GDP_TOP_YEAR_SQL, "lowest_positive": GDP_LOWEST_POSITIVE_SQL,
    "shortest_names": GDP_SHORTEST_NAMES_SQL, "longest_names": GDP_LONGEST_NAMES_SQL,
    "year_total": GDP_YEAR_TOTAL_SQL, "country_average": GDP_COUNTRY_AVERAGE_SQL,
    "country_count": GDP_COUNTRY_COUNT_SQL, "count_above": GDP_COUNT_ABOVE_SQL,
    "pair_total": GDP_PAIR_TOTAL_SQL,
}
