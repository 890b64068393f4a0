"""The liquid-formulation rule.

A product counts as liquid, for patients who cannot swallow solids, when
its description contains a liquid term and no solid term. The match is an
unanchored, case-sensitive regular-expression search; quoted spaces are
part of the terms, and the volume term is a digit, any one character, then
``ml`` (so ``100ml`` and ``5 ml`` match but ``5ml`` alone does not).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Liquid terms: " susp ", "suspension", "drop", "solution", " soln ", and a
# digit followed by any one character and "ml".
LIQUID_PATTERN = r" susp |suspension|drop|solution| soln |[0-9].ml"

# Solid terms, which win over liquid ones: " cap ", " tab ", " capsule", "tablet".
SOLID_PATTERN = r" cap | tab | capsule|tablet"


def is_liquid(
    description: Column | str,
    fold_case: bool = False,
    liquid_pattern: str = LIQUID_PATTERN,
    solid_pattern: str = SOLID_PATTERN,
) -> Column:
    """Boolean column: the description is liquid by the rule; null for a null description.

    ``fold_case`` applies the rule to the lower-cased text instead.
    """
    text = F.col(description) if isinstance(description, str) else description
    if fold_case:
        text = F.lower(text)
    return text.rlike(liquid_pattern) & ~text.rlike(solid_pattern)
