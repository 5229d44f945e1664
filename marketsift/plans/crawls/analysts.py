"""Analyst reports written as a single SQL statement, including queries over stored HTML pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8

from marketsift.operators.card_function import query_tables
from marketsift.sources.schemas import SCHEMAS
from marketsift.sources.store import open_store
from marketsift.sources.tables import Source, repartition_pages

SELLER_RENTS = """
WITH adverts AS (
    SELECT
        CASE
            WHEN contains(location, 'La Serena') THEN 'La Serena'
            WHEN contains(location, 'Coquimbo') THEN 'Coquimbo'
            ELSE 'Otras zonas'
        END AS city,
        coalesce(seller, 'Particular / No especificado') AS seller,
        try_cast(nullif(regexp_replace(price_text, '[^0-9]', ''), '') AS double) AS price
    FROM cards(
        TABLE(SELECT html FROM result_pages WHERE site = 'classifieds'),
        '.d3-ad-tile__content',
        title => '.d3-ad-tile__title',
        price_text => '.d3-ad-tile__price',
        location => '.d3-ad-tile__location',
        seller => '.d3-ad-tile__seller span'
    )
    WHERE title <> ''
)
SELECT city, seller, count(*) AS listings, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM adverts
WHERE price BETWEEN 150000 AND 1500000
GROUP BY city, seller
ORDER BY city, seller
"""


def query_stored_tables(
    spark: SparkSession,
    data_dir: Source,
    sql: str = SELLER_RENTS,
    tables: Sequence[str] = ("result_pages",),
) -> DataFrame:
    """Run a SQL query over the given tables in ``data_dir``. The query can parse HTML with the ``cards`` UDTF."""
    store = open_store(spark, data_dir)

    def load_table(name: str) -> DataFrame:
        df = store.read(name, SCHEMAS.get(name))
        if ("html", "string") not in df.dtypes:
            return df
        return repartition_pages(df).withColumn("html", make_valid_utf8("html"))

    return query_tables(spark, sql, **{name: load_table(name) for name in tables})


def seller_rents_by_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plausible monthly rents by city and seller with one SQL query over the stored classifieds pages."""
    return query_stored_tables(spark, data_dir, SELLER_RENTS, ["result_pages"])
