"""Jobs as DataFrame plans: cleaning, curated and business views, ledger, dashboard,
data-quality reports, approximate statistics and models."""
