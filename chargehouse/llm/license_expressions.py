"""Licence expressions such as `MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)`.

A licence's *freedom* says how freely a work under it may be reused, from 0 (not at all) to 1. The
figures are a filtering policy and no legal advice.
"""

import re
from dataclasses import dataclass

UNKNOWN_PERMISSIVENESS = 0.5
# Permissiveness by lowercase license identifier prefix. The longest matching prefix applies.
PERMISSIVENESS = {
    "0bsd": 1.0,
    "agpl": 0.3,
    "apache": 1.0,
    "bsd": 1.0,
    "cc-by": 0.9,
    "cc-by-nc": 0.2,
    "cc-by-nc-nd": 0.1,
    "cc-by-nd": 0.2,
    "cc-by-sa": 0.7,
    "cc0": 1.0,
    "epl": 0.7,
    "gpl": 0.4,
    "isc": 1.0,
    "lgpl": 0.6,
    "mit": 1.0,
    "mpl": 0.7,
    "public-domain": 1.0,
    "reserved": 0.0,
    "unlicense": 1.0,
    "zlib": 1.0,
}

# A license exception only adds permissions: it removes this fraction of the restrictions.
_EXCEPTION_BONUS = 0.25
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_IDENTIFIER = re.compile(r"[a-z0-9]+(?:[-.:][a-z0-9]+)*\+?")
_TOKEN = re.compile(rf"{_IDENTIFIER.pattern}|[^ \t]")
_FAMILY = re.compile(
    f"({'|'.join(sorted(PERMISSIVENESS, key=len, reverse=True))})(?![a-z])"
)


@dataclass(frozen=True)
class LicenseEvaluation:
    """An expression's license identifiers, permissiveness score (`freedom`) and end offset."""

    licenses: frozenset[str]
    freedom: float
    end: int


def get_permissiveness(identifier: str) -> float:
    match = _FAMILY.match(identifier)
    return PERMISSIVENESS[match[1]] if match else UNKNOWN_PERMISSIVENESS


def evaluate_expression(text: str, start: int = 0) -> LicenseEvaluation | None:
    """Evaluate the expression at offset `start` of a lowercase text, or return None if malformed.

    The expression ends at the end of the line or where other text follows. `or` takes the more
    permissive operand, `and` takes the more restrictive one and has higher precedence, and `with`
    adds an exception to a single license.
    """
    postfix, end = _to_postfix(text, start)
    licenses, score_stack = [], []
    for i, token in enumerate(postfix):
        if token not in _PRECEDENCE:
            licenses.append(token)
            score_stack.append(get_permissiveness(token))
            continue
        right, left = score_stack.pop(), score_stack.pop()
        if token != "with":
            score_stack.append(max(left, right) if token == "or" else min(left, right))
        elif _PRECEDENCE.keys().isdisjoint(postfix[i - 2 : i]):
            licenses.pop()
            score_stack.append(left + _EXCEPTION_BONUS * (1 - left))
        else:
            return None
    return (
        LicenseEvaluation(frozenset(licenses), score_stack[0], end)
        if score_stack
        else None
    )


def _to_postfix(text: str, start: int) -> tuple[list[str], int]:
    """Return the expression's tokens in postfix order (empty if malformed) and its end offset.

    Uses Dijkstra's shunting-yard algorithm, which is iterative, so any nesting depth is safe.
    """
    output = []
    operator_stack = []
    depth = 0
    expects_operand = True
    end = start
    for match in _TOKEN.finditer(text, start):
        token = match[0]
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif (
            expects_operand
            and token not in _PRECEDENCE
            and _IDENTIFIER.fullmatch(token)
        ):
            output.append(token)
            expects_operand = False
        elif not expects_operand and token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            output.extend(iter(operator_stack.pop, "("))
            depth -= 1
        else:
            break
        end = match.end()
    return ([] if expects_operand or depth else output + operator_stack[::-1]), end
