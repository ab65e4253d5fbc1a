"""The bank's table registry: section names, target tables and declared schemas.

A section named in the registry is loaded under its declared schema; any other
section is ignored by the typed load.  Identifier columns are 64-bit so that
keys from large estates never overflow.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """One registered section: its name in the feed, its target table and schema."""

    section: str
    target: str
    schema: T.StructType

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


_SIMPLE_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
                 "timestamp": T.TimestampType()}


def _type(name: str) -> T.DataType:
    m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", name)
    return T.DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE_TYPES[name]


def _schema(columns: str) -> T.StructType:
    """A schema from ``name type, name type, ...`` using the registry's column types."""
    pairs = re.findall(r"(\w+) (\w+(?:\(\d+,\s*\d+\))?)", columns)
    return T.StructType([T.StructField(n, _type(t), True) for n, t in pairs])


# Declared column order and types of the ten bank tables, as the exports carry them.
BANK_SCHEMAS: dict[str, str] = {
    "BRANCHES": "BranchID bigint, BranchName string, Town string, County string, Region string, "
    "SortCodePrefix string, OpenDate timestamp",
    "EMPLOYEES": "EmployeeID bigint, BranchID bigint, FirstName string, LastName string, "
    "JobTitle string, HireDate timestamp, ManagerID bigint",
    "CUSTOMERS": "CustomerID bigint, FirstName string, LastName string, DateOfBirth timestamp, "
    "NationalInsuranceNumber string, Email string, Phone string, AddressLine1 string, "
    "Town string, County string, PostCode string, CustomerSegment string, KYCStatus string, "
    "CreatedDate timestamp",
    "ACCOUNTTYPES": "AccountTypeID bigint, TypeName string, InterestRate decimal(18,6), "
    "MinBalance decimal(18,2), OverdraftLimit decimal(18,2)",
    "ACCOUNTS": "AccountID bigint, CustomerID bigint, BranchID bigint, AccountTypeID bigint, "
    "SortCode string, AccountNumber string, OpenDate timestamp, CloseDate timestamp, "
    "Status string, CurrentBalance decimal(18,2), Currency string",
    "CARDS": "CardID bigint, AccountID bigint, CardNumberMasked string, CardType string, "
    "IssueDate timestamp, ExpiryDate timestamp, Status string",
    "TRANSACTIONTYPES": "TransactionTypeID bigint, TypeName string, Category string",
    "TRANSACTIONS": "TransactionID bigint, AccountID bigint, TransactionTypeID bigint, "
    "TransactionDateTime timestamp, Amount decimal(18,2), Currency string, Channel string, "
    "MerchantCategory string, Description string, BalanceAfter decimal(18,2), EmployeeID bigint",
    "LOANS": "LoanID bigint, CustomerID bigint, BranchID bigint, LoanType string, "
    "PrincipalAmount decimal(18,2), InterestRate decimal(18,3), TermMonths int, "
    "StartDate timestamp, Status string",
    "LOANPAYMENTS": "PaymentID bigint, LoanID bigint, DueDate timestamp, PaymentDate timestamp, "
    "AmountDue decimal(18,2), AmountPaid decimal(18,2), PaymentStatus string",
}

# Name of each section's table when it is stored as a file of its own.
STORED_TABLE_NAMES: dict[str, str] = {
    "BRANCHES": "branches",
    "EMPLOYEES": "employees",
    "CUSTOMERS": "customers",
    "ACCOUNTTYPES": "account_types",
    "ACCOUNTS": "accounts",
    "CARDS": "cards",
    "TRANSACTIONTYPES": "transaction_types",
    "TRANSACTIONS": "transactions",
    "LOANS": "loans",
    "LOANPAYMENTS": "loan_payments",
}

TARGET_PREFIX = "bronze_"


def bank_registry(prefix: str = TARGET_PREFIX) -> dict[str, TableSpec]:
    """The ten-table bank registry; target tables are ``prefix`` plus the lower-cased name."""
    return {
        name: TableSpec(name, prefix + name.lower(), _schema(ddl))
        for name, ddl in BANK_SCHEMAS.items()
    }


def spec_for(section: str, registry: dict[str, TableSpec] | None = None) -> TableSpec:
    return (registry or bank_registry())[section]
