-- uses: parsed_periods
SELECT *, strftime(month, '%Y년%m월') AS month_label_ko FROM parsed_periods
