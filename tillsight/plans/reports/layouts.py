"""Headers, number formats and sort order of the nine standard reports. Downstream consumers depend on all three."""

from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    asc_nulls_last,
    desc,
    desc_nulls_last,
)

from tillsight.operators.layout import Layout

_KPI_HEADERS = {
    "revenue": "Revenue",
    "transactions": "Transactions",
    "avg_ticket": "Avg_Ticket",
}
_KPIS = tuple(_KPI_HEADERS)

TOP_MERCHANTS = Layout(
    headers={
        "month_year": "Month",
        "city_id": "City",
        "merchant_name": "Merchant",
        "revenue": "Total_Sales",
        "transactions": "No_of_sales",
    },
    order={
        "month_year": asc_nulls_first,
        "city_id": asc_nulls_first,
        "revenue_rank": asc,
    },
    thousands=("revenue", "transactions"),
)

AVERAGE_BY_STATE = Layout(
    headers={
        "merchant_name": "Merchant",
        "state_id": "State_ID",
        "avg_ticket": "Average_Amount",
    },
    order={
        "avg_ticket": desc_nulls_last,
        "merchant_name": asc_nulls_last,
        "state_id": asc_nulls_last,
    },
    thousands=("avg_ticket",),
)

TOP_HOURS = Layout(
    headers={"category": "Product_Category", "hour_label": "Hour"},
    order={"category": asc, "revenue_rank": asc},
)

CATEGORY_FIT = Layout(
    headers={
        "merchant_id": "merchant_id",
        "transactions": "total_sales",
        "top_city": "top_city",
        "top_city_transactions": "top_city_sales",
        "top_category": "merchant_top_category",
        "top_category_transactions": "merchant_category_sales",
        "city_category": "city_dominant_category",
        "city_category_transactions": "city_category_sales",
        "match_label": "correlation",
    },
    order={"transactions": desc, "merchant_id": asc},
    thousands=(
        "transactions",
        "top_city_transactions",
        "top_category_transactions",
        "city_category_transactions",
    ),
)

CITY_SUMMARY = Layout(
    headers={
        "city_id": "City",
        **_KPI_HEADERS,
        "top_category": "Top_Category",
        "top_category_transactions": "Top_Category_Transactions",
        "top_category_revenue": "Top_Category_Revenue",
    },
    order={"revenue": desc_nulls_last, "city_id": asc},
    thousands=(*_KPIS, "top_category_transactions", "top_category_revenue"),
)

CATEGORY_SUMMARY = Layout(
    headers={"category": "Category", **_KPI_HEADERS},
    order={"revenue": desc_nulls_last, "category": asc},
    thousands=_KPIS,
)

MONTH_SUMMARY = Layout(
    headers={"month_year": "Month", **_KPI_HEADERS},
    order={"month_year": asc_nulls_first},
    thousands=_KPIS,
)

HOUR_SUMMARY = Layout(
    headers={"hour": "Hour", **_KPI_HEADERS},
    order={"hour": asc_nulls_first},
    thousands=_KPIS,
)

INSTALLMENT_SUMMARY = Layout(
    headers={
        "installment_type": "Installment_Type",
        "transactions": "Transactions",
        "revenue": "Total_Revenue",
        "avg_ticket": "Avg_Ticket",
        "gross_profit": "Gross_Profit",
        "default_loss": "Default_Loss",
        "net_profit": "Net_Profit",
        "margin_pct": "Profit_Margin_%",
    },
    order={"in_installments": asc},
    thousands=(*_KPIS, "gross_profit", "default_loss", "net_profit"),
)
