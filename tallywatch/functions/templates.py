"""Render ``{{ field }}`` templates with column values."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, replace

_PLACEHOLDER = re.compile(r"\{\{\s*(.*?)\s*\}\}")

# Escape the ampersand first to avoid double-escaping the other entities.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}


def escape_html(text: Column) -> Column:
    """Replace HTML special characters with their entities."""
    for character, entity in _HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def render_template(
    template: str, fields: Mapping[str, Column], escape: bool = True
) -> Column:
    """Replace each placeholder with its field value, rendering nulls as empty strings.

    Raises:
        ValueError: if a placeholder references an unknown field. Rendering it as blank would hide
            the mistake.
    """
    segments = _PLACEHOLDER.split(template)
    unknown_fields = sorted(set(segments[1::2]) - set(fields))
    if unknown_fields:
        raise ValueError(
            f"unknown template fields {unknown_fields}; available are {sorted(fields)}"
        )

    def render_field(name: str) -> Column:
        text = fields[name].cast("string")
        return escape_html(text) if escape else text

    return concat_ws(
        "",
        *(
            render_field(segment) if index % 2 else lit(segment)
            for index, segment in enumerate(segments)
        ),
    )
