-- uses: sound_changes, daily_closes
SELECT line_id, id, updated_at::DATE AS booking_date, exchange_rate,
       round(price * exchange_rate, 2)::DECIMAL(18, 2) AS price_in_nok
FROM sound_changes
LEFT JOIN daily_closes AS c ON c.currency = sound_changes.currency AND day = updated_at::DATE
