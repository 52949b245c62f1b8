"""Executor-side helpers for arbitrarily nested JSON, which column expressions cannot traverse."""

from __future__ import annotations

import decimal
import json
import re
from collections.abc import Generator, Iterator
from decimal import Decimal
from typing import Any, NoReturn

#: Sentinel returned by ``parse`` for invalid JSON, since None already represents JSON null.
INVALID_JSON = Ellipsis
#: Lossless decimal context. An exponent of over 18 digits yields infinity or zero.
EXACT_DECIMAL_CONTEXT = decimal.Context(
    decimal.MAX_PREC, Emin=decimal.MIN_EMIN, Emax=decimal.MAX_EMAX, traps=[]
)

Path = tuple[str | None, ...]

_JSON_TOKEN_PATTERN = re.compile(
    r""""(?:[^"\\]++|\\.)*+"?|[][{}]|[^][{}"]+""", re.DOTALL
)


class BigInteger(Decimal):
    """An integer literal (no fraction or exponent) that may be too long to parse as an ``int``."""


def parse(text: str | None) -> Any:
    """Parse strict JSON, reading numbers with a fraction or exponent as decimals.

    Nesting depth and number length are unlimited. Returns ``INVALID_JSON`` for malformed input.
    """
    for parser in (_parse_standard, _parse_iteratively):
        try:
            return parser(text or "")
        except json.JSONDecodeError:
            return INVALID_JSON
        except (ValueError, ArithmeticError, RecursionError) as error:
            last_error = error
    raise last_error


def _parse_standard(text: str) -> Any:
    return json.loads(text, parse_float=Decimal, parse_constant=_reject_constant)


def _reject_constant(text: str) -> NoReturn:
    raise json.JSONDecodeError("not JSON", text, 0)


def _parse_iteratively(text: str) -> Any:
    """Parse each container as it closes, using ``NaN`` as a placeholder for nested containers."""

    def parse_level(tokens: list[str], children: list[Any]) -> Any:
        children.reverse()
        return json.loads(
            "".join(tokens),
            parse_int=BigInteger,
            parse_float=EXACT_DECIMAL_CONTEXT.create_decimal,
            parse_constant=lambda name: (
                children.pop() if children else _reject_constant(name)
            ),
        )

    stack: list[tuple[list[str], list[Any]]] = [([], [])]
    for token in _JSON_TOKEN_PATTERN.findall(text):
        if token in ("[", "{"):
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in ("]", "}") and len(stack) > 1:
            child = parse_level(*stack.pop())
            stack[-1][0].append(" NaN ")
            stack[-1][1].append(child)
    return parse_level(*stack[-1])


def iter_scalars(tree: Any) -> Iterator[tuple[Path, Any]]:
    """Yield ``(path, value)`` for each scalar. Paths hold object keys, with None for an array."""
    stack: list[tuple[Path, Any]] = [((), tree)]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack.extend([((*path, key), child) for key, child in value.items()])
        elif isinstance(value, list):
            stack.extend([((*path, None), element) for element in value])
        else:
            yield path, value


def contains(tree: Any, fragment: Any) -> bool:
    """Check whether ``tree`` contains ``fragment``, with matching nesting and JSON types."""
    stack = [_compare_level(tree, fragment)]
    result = None
    while stack:
        try:
            stack.append(_compare_level(*stack[-1].send(result)))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result


def _compare_level(tree: Any, fragment: Any) -> Generator[tuple[Any, Any], bool, bool]:
    """Check containment at one level, yielding child pairs to compare instead of recursing."""
    if isinstance(fragment, dict) and isinstance(tree, dict):
        for key, expected in fragment.items():
            if key not in tree or not (yield tree[key], expected):
                return False
        return True
    if isinstance(fragment, list) and isinstance(tree, list):
        for expected in fragment:
            for element in tree:
                if (yield element, expected):
                    break
            else:
                return False
        return True
    types_compatible = isinstance(tree, bool) == isinstance(fragment, bool)
    return fragment is not INVALID_JSON and types_compatible and tree == fragment
