SELECT *
FROM weather_history
WHERE (postal_code, country) = ('ZQ4 7XZ', 'GB') AND strftime(date_valid_std, '%Y-%m') = '2022-03'
