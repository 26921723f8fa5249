"""Parsers for JSON and XML landing files, using an explicit schema.

If a feed's data type for a field is unreliable, declare the field as ``string`` and cast it afterwards.
"""

from __future__ import annotations

from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    from_json,
    from_xml,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
)

from tarnhouse.sources.landing import FILE_COLUMNS, POSITION, lines

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_broken",
}


def is_json_object(text: Column) -> Column:
    """Check whether a string is exactly one valid JSON object, regardless of its schema. Never returns null."""
    # The parser stops after the first value, so append a sentinel that it only reaches if there is no trailing content.
    wrapped_json = concat(lit('{"value":'), text, lit(',"complete":true}'))
    parsed = from_json(
        wrapped_json, "complete boolean, _broken string", _STRICT_JSON_OPTIONS
    )
    expected = struct(
        lit(True).alias("complete"), lit(None).cast("string").alias("_broken")
    )
    return text.rlike(r"^\s*\{") & parsed.eqNullSafe(expected)


def parse_json_objects(json_strings: Column, schema_ddl: str) -> Column:
    """Parse an array of JSON strings into structs with the given schema. Field names are case-sensitive.

    Strings that aren't a single valid object are dropped. A type mismatch nulls only the affected field, and
    decimals retain their exact precision.
    """
    schema = f"struct<{schema_ddl}>"

    def parse_object(text: Column) -> Column:
        # Fall back to from_json because variants don't support duplicate keys or very large documents.
        return coalesce(
            try_variant_get(try_parse_json(text), "$", schema), from_json(text, schema)
        )

    return transform(F.filter(json_strings, is_json_object), parse_object)


def parse_json_lines(content: Column, schema_ddl: str) -> Column:
    """Parse JSON Lines content into an array of its valid objects, preserving order."""
    return parse_json_objects(lines(content), schema_ddl)


def read_json_lines(files_df: DataFrame, schema_ddl: str) -> DataFrame:
    """Parse JSON Lines files into one row per valid line."""
    records = posexplode(parse_json_lines(col("content"), schema_ddl)).alias(
        POSITION, "record"
    )
    return files_df.select(*FILE_COLUMNS, records).select(
        *FILE_COLUMNS, POSITION, "record.*"
    )


def read_json_documents(files_df: DataFrame, schema_ddl: str) -> DataFrame:
    """Return one parsed row for each file that is a single valid JSON object."""
    return files_df.select(
        *FILE_COLUMNS, inline(parse_json_objects(array("content"), schema_ddl))
    )


def find_malformed_json(files_df: DataFrame) -> DataFrame:
    """Return the files that are not a single valid JSON object."""
    return files_df.filter(~is_json_object(col("content"))).select(*FILE_COLUMNS)


def extract_xml_elements(files_df: DataFrame, tag: str) -> DataFrame:
    """Replace each file's ``content`` with its ``tag`` elements, from any depth or namespace, under a single root.

    Malformed files get null content and the parser's message in ``error``. Spark's XML parser can't check
    well-formedness: it stops at the end of the root element and doesn't support entities declared in the file.
    """

    def extract_elements(content: str) -> tuple[str | None, str | None]:
        try:
            document = ElementTree.fromstring(content.removeprefix("\ufeff"))
        except ElementTree.ParseError as error:
            return None, str(error)
        for element in document.iter():
            element.tag, element.tail = element.tag.rpartition("}")[2], None
        root = ElementTree.Element("all")
        root.extend(document.iter(tag))
        return ElementTree.tostring(root, "unicode"), None

    @arrow_udf("content string, error string")
    def parse_xml(contents: pa.Array) -> pa.Array:
        result_type = pa.struct([("content", pa.string()), ("error", pa.string())])
        return pa.array(
            [extract_elements(content.as_py() or "") for content in contents],
            result_type,
        )

    return files_df.select(*FILE_COLUMNS, parse_xml("content").alias("parsed")).select(
        *FILE_COLUMNS, "parsed.*"
    )


def parse_xml_elements(extracted_df: DataFrame, tag: str, schema_ddl: str) -> DataFrame:
    """Return one row per element found by ``extract_xml_elements``. Attribute columns are prefixed with ``_``."""
    element_array = from_xml("content", f"`{tag}` array<struct<{schema_ddl}>>")[tag]
    elements_df = extracted_df.select(
        *FILE_COLUMNS, posexplode(element_array).alias(POSITION, "element")
    )
    return elements_df.select(*FILE_COLUMNS, POSITION, "element.*")
