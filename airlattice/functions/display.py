"""Number and colour formatting for the map."""

# Placeholders displayed on the map for missing values.
MISSING_TEXT = "N/A"
MISSING_COLOR = "#999999"


def round_half_even(value: str, places: int) -> str:
    """Round a double to ``places`` decimals by scaling, rounding half to even and scaling back."""
    return f"(rint({value} * 1e{places}) / 1e{places})"


def integer_text(value: str) -> str:
    """Format an integer as a string, or ``N/A`` if null."""
    return f"coalesce(string({value}), '{MISSING_TEXT}')"


def fixed_text(value: str, places: int) -> str:
    """Format a number with exactly ``places`` decimals, or ``N/A`` if null."""
    return _format_or_missing(f"%.{places}f", round_half_even(value, places))


def percent_text(fraction: str) -> str:
    """Format a fraction as a percentage with two decimals, or ``N/A`` if null."""
    return _format_or_missing("%.2f%%", f"(rint({fraction} * 1e4) / 100)")


def marker_color(aqi: str) -> str:
    """Map AQI to a CSS colour from red at 0 through yellow at 50 to green at 100; grey if missing."""
    normalized = f"greatest(least({aqi} / 100d, 1d), 0d)"
    return f"""CASE
        WHEN {aqi} IS NULL OR isnan({aqi}) THEN '{MISSING_COLOR}'
        WHEN {normalized} < 0.5d THEN concat('rgb(255,', int(round(255 * ({normalized} * 2))), ',0)')
        ELSE concat('rgb(', int(round(255 * (1 - ({normalized} - 0.5d) * 2))), ',255,0)')
    END"""


def _format_or_missing(pattern: str, value: str) -> str:
    # Adding zero normalizes -0.0 to 0.0.
    return f"if({value} IS NULL, '{MISSING_TEXT}', format_string('{pattern}', {value} + 0d))"
