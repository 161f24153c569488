-- Each uuid's last payment entry.
SELECT * FROM payment_feed QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY entry_no DESC) = 1
