"""Line formats for text exports.

Doubles are written with enough precision to round-trip. Exports never overwrite an
existing directory.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyword.sources.schemas import Schema

Parser = Callable[[Column], Sequence[Column]]


@dataclass(frozen=True)
class LineFormat:
    """A headerless text format with one row per line, defined by a template and a parser."""

    schema: Schema
    template: str
    parse: Parser

    def write(self, df: DataFrame, path: str) -> None:
        """Write the DataFrame as a directory of text files, one per partition."""
        values = (F.col(name).cast("string") for name in self.schema)
        df.select(F.format_string(self.template, *values)).write.text(path)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Parse a directory of text files into a DataFrame."""
        fields = self.parse(F.col("value"))
        return spark.read.text(path).select(
            *(
                field.cast(dtype).alias(name)
                for field, (name, dtype) in zip(
                    fields, self.schema.items(), strict=True
                )
            )
        )


def _two_group_parser(pattern: str) -> Parser:
    anchored_pattern = rf"(?s)\A{pattern}\z"
    return lambda line: [
        F.regexp_extract(line, anchored_pattern, group) for group in (1, 2)
    ]


def _parse_token_score_line(line: Column) -> list[Column]:
    """Split a line on its delimiters to avoid evaluating a regex once per field.

    An id may contain spaces and commas, so the token ends at the first space and the score starts
    after the last comma.
    """
    head = F.substring_index(line, " ", 1)
    tail = F.substring_index(line, ",", -1)
    id_length = F.length(line) - F.length(head) - F.length(tail) - 2
    return [
        F.substr(head, F.lit(2)),
        F.substr(line, F.length(head) + 2, id_length),
        F.substring_index(tail, ")", 1),
    ]


TOKEN_SCORE_FORMAT = LineFormat(
    {"token": "string", "id": "string", "token_score": "double"},
    "(%s %s,%s)",
    _parse_token_score_line,
)
SCORE_SUM_FORMAT = LineFormat(
    {"id": "string", "score_sum": "double"},
    "(%s,%s)",
    _two_group_parser(r"\((.*),([^,]*)\)"),
)
PREDICTION_FORMAT = LineFormat(
    {"label": "double", "prediction": "double"},
    "%s,%s",
    _two_group_parser(r"([^,]*),([^,]*)"),
)
