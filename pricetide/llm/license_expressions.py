"""Parse and score license expressions such as ``MIT OR (GPL-2.0 WITH Font-exception-2.0)``."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

# Openness score by license family, from 1 (permissive) to 0 (no reuse allowed).
OPENNESS_SCORES = {
    **dict.fromkeys(
        ("0bsd", "apache", "bsd", "cc0", "isc", "mit", "public-domain"), 1.0
    ),
    **dict.fromkeys(("unlicense", "zlib"), 1.0),
    "cc-by": 0.9,
    **dict.fromkeys(("cc-by-sa", "epl", "lgpl", "mpl"), 0.6),
    **dict.fromkeys(("gfdl", "gpl"), 0.4),
    "agpl": 0.3,
    **dict.fromkeys(("cc-by-nc", "cc-by-nd"), 0.1),
    "all-rights-reserved": 0.0,
}
# Operator precedence; higher values bind more tightly.
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

_TOKEN_PATTERN = re.compile(r"[a-z0-9]+(?:[.:-][a-z0-9]+)*\+?|\S")


def to_postfix(line: str) -> list[str]:
    """Convert the expression at the start of a lowercase line to postfix using shunting-yard.

    Text after a complete expression, such as a comment terminator, is ignored. Return an empty
    list if an operand or a closing parenthesis is missing.
    """
    output: list[str] = []
    operator_stack: list[str] = []
    expects_operand = True
    for match in _TOKEN_PATTERN.finditer(line):
        token = match[0]
        if expects_operand and token == "(":
            operator_stack.append(token)
        elif expects_operand:
            if token in PRECEDENCE or not (token.isascii() and token[0].isalnum()):
                break
            output.append(token)
            expects_operand = False
        elif token in PRECEDENCE:
            while (
                operator_stack
                and PRECEDENCE.get(operator_stack[-1], 0) >= PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif token == ")" and "(" in operator_stack:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
        else:
            break
    return (
        []
        if expects_operand or "(" in operator_stack
        else output + operator_stack[::-1]
    )


@dataclass(frozen=True)
class LicensePolicy:
    """Openness scores by license family, with a default for unknown ones and an exception bonus."""

    openness: Mapping[str, float] = field(default_factory=OPENNESS_SCORES.copy)
    unknown: float = 0.5
    exception_bonus: float = 0.2

    def worth(self, identifier: str) -> float:
        """Return the score of the identifier's longest matching family prefix, or ``unknown``."""
        family = identifier.rstrip("+")
        while family and family not in self.openness:
            family = family.rpartition("-")[0]
        return self.openness.get(family, self.unknown)

    def evaluate(self, postfix: list[str]) -> float:
        """Score a postfix expression.

        ``or`` takes the higher score, ``and`` takes the lower, and ``with`` adds
        ``exception_bonus`` to its left operand, capped at 1.
        """
        stack: list[float] = []
        for token in postfix:
            if token not in PRECEDENCE:
                stack.append(self.worth(token))
                continue
            right, left = stack.pop(), stack.pop()
            if token == "with":
                stack.append(min(1.0, left + self.exception_bonus))
            else:
                stack.append(max(left, right) if token == "or" else min(left, right))
        return stack.pop()
