SELECT *, spend / nullif(bookings, 0) AS cost_per_booking FROM ledger
