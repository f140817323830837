"""Rating formulas that build column expressions from a set of coefficients."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearTerm:
    """Adds ``rate * (column - origin)``."""

    column: str
    rate: float
    origin: float = 0.0

    def amount(self) -> Column:
        return self.rate * _offset(self.column, self.origin)


@dataclass(frozen=True)
class AbsoluteDistanceTerm:
    """Adds ``rate * abs(column - origin)``."""

    column: str
    rate: float
    origin: float

    def amount(self) -> Column:
        return self.rate * F.abs(_offset(self.column, self.origin))


@dataclass(frozen=True)
class StepTerm:
    """Adds ``jump + rate * (column - origin)`` at or above ``origin``, and zero below it."""

    column: str
    origin: float
    jump: float
    rate: float = 0.0

    def amount(self) -> Column:
        offset = _offset(self.column, self.origin)
        return F.when(offset < 0, 0.0).otherwise(self.jump + self.rate * offset)


@dataclass(frozen=True)
class CategoricalTerm:
    """Adds the amount for an exact category match, and zero for null or unknown categories."""

    column: str
    amounts: Mapping[str, float] = field(default_factory=dict)

    def amount(self) -> Column:
        matches = [
            F.when(F.col(self.column) == name, x) for name, x in self.amounts.items()
        ]
        return F.coalesce(*matches, F.lit(0.0))


@dataclass(frozen=True)
class RatingFormula:
    """A base value plus terms, clamped to ``bounds``. Null if any numeric input is null."""

    base: float
    terms: tuple[LinearTerm | AbsoluteDistanceTerm | StepTerm | CategoricalTerm, ...]
    bounds: tuple[float, float]
    decimals: int | None = None

    def rate(self) -> Column:
        total = sum((term.amount() for term in self.terms), F.lit(float(self.base)))
        low, high = map(float, self.bounds)
        clamped = F.when(total < low, low).when(total > high, high).otherwise(total)
        return clamped if self.decimals is None else F.bround(clamped, self.decimals)


# The tariff's coefficients for the new-business premium, in euros.
PREMIUM_FORMULA = RatingFormula(
    base=200,
    terms=(
        LinearTerm("age_conducteur", 1.8),
        LinearTerm("puissance", 15),
        LinearTerm("zone_geo", 20),
        LinearTerm("majoration", 5),
        LinearTerm("freq_sinistre", 40),
        CategoricalTerm("formule", {"Tous Risques": 30}),
    ),
    bounds=(120, 1500),
)

# The tariff's coefficients for the price ratio.
PRICE_RATIO_FORMULA = RatingFormula(
    base=1.12,
    terms=(
        LinearTerm("anciennete", -0.004),
        AbsoluteDistanceTerm("age_conducteur", 0.0015, origin=45),
        StepTerm("age_conducteur", origin=80, jump=0.06, rate=0.003),
        LinearTerm("majoration", 0.0025),
        LinearTerm("zone_geo", 0.008, origin=3),
        LinearTerm("freq_sinistre", 0.04),
        LinearTerm("nb_sinistres_3ans", 0.008),
        LinearTerm("nb_conducteurs", 0.005, origin=1),
        CategoricalTerm("canal", {"Direct": -0.02, "Courtier": 0.015}),
        CategoricalTerm("formule", {"Tous Risques": 0.01, "Tiers": -0.005}),
        CategoricalTerm("usage", {"Trajet": 0.012}),
    ),
    bounds=(0.85, 1.60),
    decimals=4,
)


def _offset(column: str, origin: float) -> Column:
    return F.col(column).cast("double") - origin
