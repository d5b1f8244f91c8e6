"""Vectorized regex matching for search patterns that are unsafe to run on Java's engine.

RE2, bundled with Arrow, matches in linear time for any pattern, but doesn't support lookarounds, backreferences or
repetition counts above 1000. The few patterns that use them fall back to the backtracking engine of the `regex`
package, after RE2 has prefiltered the fields on the rest of the pattern.
"""

import re
import sys
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# Case-folded text never contains this letter and no pattern matches it, so joined fields can be searched in one pass.
FIELD_SEPARATOR = "a"
# A longer regex could overflow the JVM stack. This limit affects how a pattern is executed, never its results.
MAX_JVM_REGEX_LENGTH = 2000

_WORD_CHAR = "[0-9A-Z_]"
ASSERTIONS = {
    "^": f"(?<![^{FIELD_SEPARATOR}])",
    "$": f"(?![^{FIELD_SEPARATOR}])",
    r"\b": f"(?:(?<={_WORD_CHAR})(?!{_WORD_CHAR})|(?<!{_WORD_CHAR})(?={_WORD_CHAR}))",
    r"\B": f"(?:(?<={_WORD_CHAR})(?={_WORD_CHAR})|(?<!{_WORD_CHAR})(?!{_WORD_CHAR}))",
}
# In a pattern's `regex`, every literal symbol is escaped and every quantifier has the form `{min,max}`.
TOKEN_REGEX = r"(?s)\\x..|\\.|\[(?:\\.|[^\]\\])*\]|\{[0-9]+,[0-9]*\}\??|."
_UNBOUNDED_REPEAT_REGEX = r"(?s)((\[.*\])\{[0-9]+,\})\??"


def arrow_rlike(text: Column | str, expression: Column | str) -> Column:
    """Match case-folded text against a pattern's `regex`, like `rlike`. Returns false if either input is null."""

    @F.arrow_udf("boolean")
    def match_batch(texts: pa.Array, expressions: pa.Array) -> pa.Array:
        rows = (
            pa.table({"expression": expressions, "row": np.arange(len(texts))})
            .filter(texts.is_valid())
            .drop_null()
        )
        groups = rows.group_by("expression", use_threads=False).aggregate(
            [("row", "list")]
        )
        result = np.zeros(len(texts), bool)
        for pattern, row_indices in zip(
            groups["expression"].to_pylist(), groups["row_list"]
        ):
            result[
                row_indices.values.take(
                    _find_matching_rows(texts.take(row_indices.values), pattern)
                ).to_numpy()
            ] = True
        return pa.array(result)

    return match_batch(text, expression)


def linear_form(expression: str) -> str | None:
    """Translate the expression to an RE2 pattern for a single field, or return None if RE2 doesn't support it."""
    # RE2 would treat a repetition count this large as literal text instead of rejecting it.
    if re.search("[0-9]{9}[,}]", expression):
        return None
    for native, portable in ASSERTIONS.items():
        expression = expression.replace(portable, native)
    # Without the anchor, RE2 would also try to start a match inside a multibyte character.
    anchored = f"^(?s:.*)(?:{expression})"
    try:
        pc.match_substring_regex(pa.array([""]), anchored)
    except pa.ArrowInvalid:
        return None
    return anchored


def _find_matching_rows(texts: pa.Array, expression: str) -> pa.Array:
    field_lists = pc.split_pattern(texts, FIELD_SEPARATOR)
    fields = field_lists.flatten()
    row_indices = pc.list_parent_indices(field_lists)
    if re2_pattern := linear_form(expression):
        return row_indices.filter(pc.match_substring_regex(fields, re2_pattern))

    branches, (matched, candidates) = _split_alternatives(expression), np.zeros(
        (2, len(fields)), bool
    )
    for branch in branches:
        prefilter_mask = np.ones(len(fields), bool)
        for re2_pattern in filter(
            None, map(linear_form, _derive_prefilter_patterns(branch))
        ):
            prefilter_mask &= pc.match_substring_regex(fields, re2_pattern).to_numpy(
                zero_copy_only=False
            )
        (matched if linear_form("".join(branch)) else candidates)[prefilter_mask] = True
    if (unverified := candidates & ~matched).any():
        search = _compile_backtracking_search(
            "|".join(map(_limit_backtracking, branches))
        )
        matched[unverified] = [
            bool(search(field)) for field in fields.filter(unverified).to_pylist()
        ]
    return row_indices.filter(matched)


def _split_alternatives(expression: str) -> list[list[str]]:
    """Split the expression into top-level alternatives, each a list of terms with their quantifiers."""
    branches: list[list[list[str]]] = [[]]
    depth = 0
    for token in re.findall(TOKEN_REGEX, expression):
        if depth or token.startswith("{"):
            branches[-1][-1].append(token)
        elif token == "|":
            branches.append([])
        else:
            branches[-1].append([token])
        depth += (token == "(") - (token == ")")
    return [list(map("".join, branch)) for branch in branches]


def _derive_prefilter_patterns(branch: list[str]) -> Iterator[str]:
    """Yield patterns that any field matching the branch must also match.

    They are built from the terms RE2 supports and the positive lookarounds. Any other term is approximated, since it
    can only match characters that the branch references somewhere.
    """
    tokens = set(re.findall(TOKEN_REGEX, "".join(branch)))
    char_tokens = sorted(
        token
        for token in tokens
        if token[0] in "\\[" or token.isalnum() or not token.isascii()
    )
    unsupported = (term for term in set(branch) if not linear_form(term))
    replacements = {
        term: "" if re.match(r"\(\?<?[=!]", term) else f"(?:{'|'.join(char_tokens)})*"
        for term in unsupported
    }
    relaxed = [replacements.get(term, term) for term in branch]
    yield "".join(relaxed)
    for index, term in enumerate(branch):
        if lookaround := re.fullmatch(r"(?s)\(\?(<?)=(.*)\)", term):
            required = f"(?:{lookaround[2]})"
            yield (
                required + "".join(relaxed[index + 1 :])
                if lookaround[1]
                else "".join(relaxed[:index]) + required
            )


def _limit_backtracking(branch: list[str]) -> str:
    """Rewrite the branch with atomic groups to avoid redundant backtracking.

    Characters of a class that sit between two unbounded repeats of that class are matched at their first occurrence.
    The second repeat covers any later occurrence, so trying those would only multiply the run time. Advancing the
    match start through a run of the class also counts as such a repeat.
    """
    if first_repeat := next(
        filter(None, (re.fullmatch(_UNBOUNDED_REPEAT_REGEX, term) for term in branch)),
        None,
    ):
        branch = [f"(?<!{first_repeat[2]})", first_repeat[2] + "{0,}?", *branch]
    terms, prev_repeat, start = [], None, 0
    for term in branch:
        if repeat := re.fullmatch(_UNBOUNDED_REPEAT_REGEX, term):
            if prev_repeat and prev_repeat[2] == repeat[2]:
                terms[start:] = [f"(?>{prev_repeat[1]}?{''.join(terms[start + 1 :])})"]
            prev_repeat, start = repeat, len(terms)
        elif prev_repeat and not (
            len(term) <= 2 and regex.fullmatch(prev_repeat[2], term[-1])
        ):
            prev_repeat = None
        terms.append(term)
    return "".join(terms)


def _compile_backtracking_search(expression: str) -> Callable[[str], object]:
    """Compile a search function on a thread with a larger stack, since the compiler recurses into every group."""
    group_count = expression.count("(")
    original_recursion_limit = sys.getrecursionlimit()
    original_stack_size = threading.stack_size(2**23 + 2**12 * group_count)
    sys.setrecursionlimit(original_recursion_limit + 16 * group_count)
    try:
        with ThreadPoolExecutor(1) as pool:
            return pool.submit(regex.compile, expression).result().search
    finally:
        sys.setrecursionlimit(original_recursion_limit)
        threading.stack_size(original_stack_size)
