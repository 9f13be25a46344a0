-- Daily metrics of the fact built from raw rows.
WITH {scored_fact}
{summary:transaction_date:fact}
