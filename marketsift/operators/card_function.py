"""Card extraction as a user-defined table function (UDTF), for building reports from stored pages in pure SQL.

    SELECT site, count(*), count(price)
    FROM cards(TABLE(SELECT site, url, html FROM result_pages), 'li.offer',
               title => 'h2', price => '.price', link => 'a::link', tags => array('.tag'))
    GROUP BY site

The first argument is a table with an ``html`` column. The second is the card selector, or NULL to treat each page
as one card. Each named argument defines a field as a selector, optionally followed by ``::`` and an extraction mode
(see ``cards.Field.reading``). An empty selector reads the card itself. Wrap it in ``array(...)`` to get all matches.

The result has one row per card, with the table's other columns, a 1-based ``card_pos`` and the fields. Links are
resolved against the ``url`` column, if present. Spark cannot push filters or projections down through the
function, so apply both inside the table argument.
"""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import udtf
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult, UserDefinedTableFunction

from marketsift.functions import quoted
from marketsift.functions.text import WHITE_SPACE
from marketsift.operators.cards import markup
from marketsift.session import use_page_batches

FUNCTION_NAME = "cards"

_FIELD_PATTERN = re.compile(r"(.*?)(?:::(@[\w:-]+|\w+))?\s*", re.DOTALL)


def create_card_udtf() -> UserDefinedTableFunction:
    """Create the UDTF. It is defined locally so that it is pickled by value and executors need not import it."""

    def build_reader(
        card_selector: str | None, fields: dict[str, str | list[str]]
    ) -> markup.CardReader:
        field_specs = []
        for name, field in fields.items():
            match_all = not isinstance(field, str)
            if match_all and not (
                isinstance(field, list)
                and len(field) == 1
                and isinstance(field[0], str)
            ):
                raise ValueError(
                    f"{name} must be a constant selector, or an array of one"
                )
            selector, mode = _FIELD_PATTERN.fullmatch(
                field[0] if match_all else field
            ).groups("text")
            field_specs.append((selector.strip() or None, mode, match_all))
        # The reader needs at least one field to return a tuple per card.
        return markup.CardReader(
            card_selector, field_specs or [(None, "text", False)], WHITE_SPACE
        )

    class Cards:
        _reader = None

        @staticmethod
        def analyze(
            pages: AnalyzeArgument,
            card_selector: AnalyzeArgument,
            /,
            **fields: AnalyzeArgument,
        ) -> AnalyzeResult:
            if (
                not pages.isTable
                or "html" not in pages.dataType.names
                or not card_selector.isConstantExpression
            ):
                raise ValueError(
                    "expected a TABLE with the column html, and a constant selector of its cards"
                )
            build_reader(
                card_selector.value,
                {name: field.value for name, field in fields.items()},
            )
            passthrough_fields = [
                StructField(col.name, col.dataType)
                for col in pages.dataType
                if col.name != "html"
            ]
            schema = StructType(passthrough_fields).add("card_pos", IntegerType())
            for name, field in fields.items():
                schema.add(
                    name,
                    (
                        StringType()
                        if isinstance(field.value, str)
                        else ArrayType(StringType())
                    ),
                )
            if len({name.lower() for name in schema.names}) < len(schema):
                raise ValueError(
                    f"fields and columns need different names, unlike {schema.names}"
                )
            return AnalyzeResult(schema)

        def eval(
            self, page: Row, card_selector: str | None, /, **fields: str | list[str]
        ) -> Iterator[tuple]:
            self._reader, columns = (
                self._reader or build_reader(card_selector, fields),
                page.asDict(),
            )
            if (html := columns.pop("html")) is not None:
                text = (
                    html.removeprefix("\ufeff")
                    if isinstance(html, str)
                    else html.decode("utf-8-sig", "replace")
                )
                for position, values in enumerate(
                    self._reader.read(text, columns.get("url")), 1
                ):
                    yield *columns.values(), position, *values[: len(fields)]

    return udtf(Cards, useArrow=True).asDeterministic()


def register_card_udtf(spark: SparkSession, name: str = FUNCTION_NAME) -> None:
    """Register the UDTF for use in the session's SQL queries."""
    # Spark converts a whole batch of pages to Python rows before passing the first one to the UDTF.
    use_page_batches(spark)
    spark.udtf.register(name, create_card_udtf())


def query_tables(spark: SparkSession, sql: str, /, **tables: DataFrame) -> DataFrame:
    """Run a SQL query, which may call ``cards``, over the given DataFrames. Table names are scoped to the query."""
    register_card_udtf(spark)
    if not tables:
        return spark.sql(sql)

    def escape_braces(text: str) -> str:
        return text.replace("{", "{{").replace("}", "}}")

    placeholders = {f"table_{i}": name for i, name in enumerate(tables)}
    ctes = ", ".join(
        f"{escape_braces(quoted(name))} AS (SELECT * FROM {{{key}}})"
        for key, name in placeholders.items()
    )
    query = escape_braces(sql.rstrip("; \t\r\n"))
    return spark.sql(
        f"WITH {ctes} ({query}\n)",
        **{key: tables[name] for key, name in placeholders.items()},
    )
