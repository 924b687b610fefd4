"""Regular expressions in Python syntax, applied to Spark columns.

Site rules and settings are written for Python's `re`. Patterns that use only portable constructs are
translated to JVM syntax and run in Spark's generated code. All other patterns fall back to `re` in an
Arrow UDF, so every rule keeps its semantics.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# JVM character classes equivalent to Python's \d, \s and \w.
_JVM_CHAR_CLASSES = {
    "d": r"\p{Nd}",
    "s": r"\p{IsWhite_Space}\x1c-\x1f",
    "w": r"\p{L}\p{N}_",
}

# Constructs that can be translated. Groups may be optional but not repeated: the two engines capture
# repeated groups differently, and the JVM recurses once per repetition.
_ESCAPE = r"\\[dDsSwWtnrf]|\\[^0-9A-Za-z]"
_PORTABLE_PATTERN = re.compile(
    rf"""
      (?: {_ESCAPE} | \[\^?+(?:{_ESCAPE}|[^\\\[\]&])+\] | [^\\\[\](){{}}*+?|^$] )
      (?: (?:[*+?]|\{{[0-9]{{1,4}}(?:,[0-9]{{0,4}})?\}}) \?? )?
    | \( (?:\?:|\?P<\w+>)?
    | \) \??
    | [|^$] | \\[AZ]
    """,
    re.VERBOSE,
)
_ESCAPE_TO_TRANSLATE = re.compile(r"\\.", re.DOTALL)
_TEMPLATE_PART = re.compile(r"\\g<(\w+)>|\\([1-9][0-9]?)(?![0-9])|\\(\\)|([^\\])")


def is_valid_rule(pattern: str | None, replacement: str | None) -> bool:
    """Check whether the pattern and replacement are valid for `re.sub`."""
    if pattern is None or replacement is None:
        return False
    try:
        re.compile(pattern).sub(replacement, "")
    except (re.error, IndexError, OverflowError, RecursionError, ValueError):
        return False
    return True


def to_jvm_pattern(pattern: str) -> str | None:
    """Translate a valid Python pattern to JVM syntax, or return None if its semantics might differ."""
    tokens = _PORTABLE_PATTERN.findall(pattern)
    if "".join(tokens) != pattern:
        return None
    jvm_tokens = (
        (
            "("
            if token.startswith("(?P<")
            else _ESCAPE_TO_TRANSLATE.sub(_to_jvm_escape, token)
        )
        for token in tokens
    )
    # With (?d), only \n ends a line, as in Python.
    return "(?d)" + "".join(jvm_tokens)


def _to_jvm_escape(escape: re.Match) -> str:
    char = escape[0][1]
    if char in "dDsSwW":
        return f"[{'^' if char.isupper() else ''}{_JVM_CHAR_CLASSES[char.lower()]}]"
    return r"\z" if char == "Z" else escape[0]


def to_jvm_rule(pattern: str, replacement: str) -> tuple[str, str] | None:
    """Translate a valid pattern and replacement for `regexp_replace`, or return None if they require Python."""
    compiled = re.compile(pattern)
    jvm_pattern = to_jvm_pattern(pattern)
    parts = list(_TEMPLATE_PART.finditer(replacement))
    # The two engines advance differently after a zero-length match.
    if (
        jvm_pattern is None
        or compiled.match("")
        or "".join(part[0] for part in parts) != replacement
    ):
        return None
    template = []
    for part in parts:
        group = part[1] or part[2]
        literal = part[3] or part[4]
        if group:
            template.append(f"${compiled.groupindex.get(group) or int(group)}")
        else:
            template.append(f"\\{literal}" if literal in "\\$0123456789" else literal)
    return jvm_pattern, "".join(template)


def python_replace(text: Column, pattern: Column, replacement: Column) -> Column:
    """Apply `re.sub` to each row in an Arrow UDF; null if `text` is null."""

    @F.arrow_udf("string")
    def replace(
        texts: pa.Array, patterns: pa.Array, replacements: pa.Array
    ) -> pa.Array:
        rows = zip(patterns.to_pylist(), replacements.to_pylist(), texts.to_pylist())
        return pa.array(
            [None if row[2] is None else re.sub(*row) for row in rows], pa.string()
        )

    return replace(text, pattern, replacement)


def matches_start(text: Column, pattern: str) -> Column:
    """Check whether `pattern` matches at the start of `text`, like `re.match`; false for null."""
    jvm_pattern = to_jvm_pattern(pattern)
    if jvm_pattern is not None:
        return F.coalesce(text.rlike(rf"\A(?:{jvm_pattern})"), F.lit(False))
    compiled = re.compile(pattern)

    @F.arrow_udf("boolean")
    def matches(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                value is not None and bool(compiled.match(value))
                for value in texts.to_pylist()
            ],
            pa.bool_(),
        )

    return matches(text)
