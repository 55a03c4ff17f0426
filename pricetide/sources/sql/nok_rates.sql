SELECT base_currency AS currency, exchange_rate, target_currency
FROM currency_conversion_rates WHERE target_currency = 'NOK'
