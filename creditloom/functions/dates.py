"""Date parsing and formatting expressions, all independent of the session time zone."""


def iso_date(expr: str) -> str:
    """Parse `expr` as a YYYY-MM-DD date, returning null for any other format or an invalid date."""
    return rf"CASE WHEN {expr} RLIKE r'\A\d{{4}}-\d\d-\d\d\z' THEN try_cast({expr} AS DATE) END"


def year_text(date_expr: str) -> str:
    return f"lpad(string(year({date_expr})), 4, '0')"


def month_text(date_expr: str) -> str:
    return f"lpad(string(month({date_expr})), 2, '0')"


def month_label(date_expr: str) -> str:
    """Format a date or timestamp as 'YYYY-MM'."""
    return f"concat({year_text(date_expr)}, '-', {month_text(date_expr)})"


def quarter_label(date_expr: str) -> str:
    """Format a date or timestamp as 'YYYY-Qn'."""
    return f"concat({year_text(date_expr)}, '-Q', string(quarter({date_expr})))"
