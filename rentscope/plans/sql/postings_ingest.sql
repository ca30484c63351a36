SELECT DISTINCT * FROM payment_postings
