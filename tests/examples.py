"""Small hand-written datasets whose expected results are easy to calculate."""

from coursetally.schemas import ORDERS_SCHEMA, VISITS_SCHEMA
from tests.support import make_df_from_csv


def clean_orders(spark):
    """Return orders with month and year ends, the same month in two years, a lowercase status and a revenue tie."""
    return make_df_from_csv(
        spark,
        ORDERS_SCHEMA,
        """
        O01,U1,A,100,COMPLETED,2025-12-31
        O02,U1,A,100.25,COMPLETED,2026-01-01
        O03,U2,A,150.25,COMPLETED,2026-01-01
        O04,U3,A,100,CANCELLED,2026-01-02
        O05,U3,A,199.50,COMPLETED,2026-01-31
        O06,U2,A,50,COMPLETED,2026-02-01
        O07,U4,B,600,COMPLETED,2026-01-15
        O08,U4,B,70,completed,2026-01-16
        O09,U5,C,90,CANCELLED,2026-01-20
        O10,U5,D,30,COMPLETED,2025-01-10
        O11,U6,D,20,COMPLETED,2026-01-10
        """,
    )


def dirty_orders(spark):
    """Return orders with a duplicate row and a null in each of four columns."""
    return make_df_from_csv(
        spark,
        ORDERS_SCHEMA,
        """
        O20,U1,A,100,COMPLETED,2026-03-01
        O20,U1,A,100,COMPLETED,2026-03-01
        ,U2,A,40,COMPLETED,2026-03-02
        O21,U3,,70,COMPLETED,2026-03-02
        O22,U4,B,,COMPLETED,2026-03-01
        O23,U4,B,10,COMPLETED,2026-03-02
        O24,U5,B,20,,2026-03-02
        """,
    )


def few_visits(spark):
    """Return visits with hour boundaries, the same hour on two dates, a null id, a null user and a duplicate id."""
    return make_df_from_csv(
        spark,
        VISITS_SCHEMA,
        """
        C1,U1,2026-01-01 08:00:00,MOBILE,/a
        C2,U1,2026-01-01 08:59:59,MOBILE,/b
        C3,U2,2026-01-02 08:30:00,DESKTOP,/a
        C4,U2,2026-01-01 09:00:00,DESKTOP,/c
        ,U3,2026-01-01 19:10:00,MOBILE,/d
        C5,,2026-01-01 19:20:00,MOBILE,/d
        C1,U4,2026-01-03 00:00:00,DESKTOP,/a
        """,
    )
