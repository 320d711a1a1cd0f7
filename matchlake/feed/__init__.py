"""Feed analytics: change history that silver does not retain, and delivery health metrics."""
