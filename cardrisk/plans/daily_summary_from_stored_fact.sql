-- Daily metrics of the stored fact, as stored.
{summary:transaction_date:fraud_fact}
