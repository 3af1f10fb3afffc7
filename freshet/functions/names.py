"""Rules for normalizing feed labels into column names."""

from dataclasses import dataclass
from string import whitespace

from freshet.functions.text import literal_sql


@dataclass(frozen=True)
class NamingRule:
    """Optionally trim and lowercase a label, then apply each replacement in order, in one left-to-right pass each."""

    trim: bool = False
    lower: bool = False
    replacements: tuple[tuple[str, str], ...] = ()

    def __call__(self, label: str) -> str:
        """Apply the rule to a field name from a schema."""
        name = label.strip(whitespace) if self.trim else label
        name = name.lower() if self.lower else name
        for old, new in self.replacements:
            name = name.replace(old, new)
        return name

    def sql(self, label: str) -> str:
        """Build a SQL expression that applies the rule to labels stored as column values."""
        name = f"btrim({label}, {literal_sql(whitespace)})" if self.trim else label
        name = f"lower({name})" if self.lower else name
        for old, new in self.replacements:
            name = f"replace({name}, {literal_sql(old)}, {literal_sql(new)})"
        return name


REPORT_LABEL = NamingRule(
    lower=True,
    replacements=((" ", "_"), ("-", "_"), ("/", "_by_"), ("__", "_"), ("%", "pct")),
)
CSV_HEADER = NamingRule(
    trim=True, lower=True, replacements=((" ", "_"), ("(", ""), (")", ""))
)
DOTS_TO_UNDERSCORES = NamingRule(trim=True, replacements=((".", "_"),))
TRIMMED = NamingRule(trim=True)
TRIMMED_LOWER = NamingRule(trim=True, lower=True)
