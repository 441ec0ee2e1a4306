-- The whole cells that the source writes for a missing value.
SELECT unnest([
    '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NaN', 'nan', '-NaN', '-nan',
    'null', 'NULL', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
]) AS marker
