"""Model of merchant profit and expected losses from installment defaults."""

from dataclasses import dataclass

from pyspark.sql import Column

from tillsight.functions import ColumnOrName, as_column


@dataclass(frozen=True)
class ProfitModel:
    """Business assumptions used in all profit calculations.

    Attributes:
        margin: Gross profit as a share of revenue.
        default_rate: Share of installment plans on which the buyer defaults.
        unpaid_share: Share of a plan that is still unpaid when the buyer defaults.
    """

    margin: float = 0.25
    default_rate: float = 0.229
    unpaid_share: float = 0.5

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if not 0 <= value <= 1:
                raise ValueError(f"{name} must lie between 0 and 1, not {value}")

    def gross_profit(self, revenue: ColumnOrName) -> Column:
        """Return the profit on ``revenue`` before default losses."""
        return as_column(revenue).cast("double") * self.margin

    def default_loss(self, installment_revenue: ColumnOrName) -> Column:
        """Return the expected gross profit lost to defaults on installment sales."""
        return (
            self.gross_profit(installment_revenue)
            * self.default_rate
            * self.unpaid_share
        )

    def figures(
        self, revenue: ColumnOrName, installment_revenue: ColumnOrName
    ) -> dict[str, Column]:
        """Return gross profit, default loss and net profit. ``installment_revenue`` is the at-risk part of revenue."""
        gross = self.gross_profit(revenue)
        loss = self.default_loss(installment_revenue)
        return {"gross_profit": gross, "default_loss": loss, "net_profit": gross - loss}


DEFAULT_PROFIT_MODEL = ProfitModel()
