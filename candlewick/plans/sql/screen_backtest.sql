WITH {backtest}
SELECT * FROM selected
