SELECT DISTINCT code FROM daily_bars WHERE day = DATE '2024-01-02'
