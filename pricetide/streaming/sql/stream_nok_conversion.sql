-- uses: sound_changes, nok_rates
SELECT line_id, id, price, currency, system_timestamp,
       round(price * exchange_rate, 2)::DECIMAL(18, 2) AS price_in_nok
FROM sound_changes LEFT JOIN nok_rates USING (currency)
