"""Join keys for surveys, stores, customers and orders."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lpad, nullif, regexp_extract

# Number of digits in a personal tax ID (CPF) and a company tax ID (CNPJ).
TAX_ID_WIDTH = 11
COMPANY_ID_WIDTH = 14
# Order line columns that may contain a tax ID, in order of precedence.
LINE_TAX_ID_COLUMNS = (
    "customer_cpf",
    "customer_cnpj",
    "exclusive_physical.customer_cpf_ame",
    "exclusive_physical.employee_cpf",
)


def response_store_id() -> Column:
    """Extract the leading store ID from a response's free-text `store_ref`, or return null.

    Handles ``412``, ``00412``, ``L412 - NAME`` and URL-encoded forms such as ``+L412+-+NAME``.
    """
    digits = regexp_extract("store_ref", r"^[ \t\r\n\f+]*L?([0-9]+)", 1)
    return nullif(digits, lit("")).try_cast("bigint")


def response_tax_id() -> Column:
    """Zero-pad a response's `customer_ref` to the width of a personal tax ID.

    This restores the leading zeros dropped by the survey tool. Longer company IDs are truncated,
    so they will not match the company's profile.
    """
    return lpad("customer_ref", TAX_ID_WIDTH, "0")


def line_tax_id() -> Column:
    """Return an order line's first non-null tax ID, which identifies the buyer."""
    return coalesce(*LINE_TAX_ID_COLUMNS)


def profile_tax_id() -> Column:
    """Return the tax ID that joins a profile to responses: the CNPJ, falling back to the CPF."""
    return coalesce("customer_cnpj", "customer_cpf")
