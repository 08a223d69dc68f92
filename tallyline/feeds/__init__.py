"""File feeds loaded on business days: inbox handling, release schedule, file ledger and a generic CSV feed."""
