if(shipped = 0, 0, (20000 * bought + shipped) // (2 * shipped)) / 100 AS buyout_pct
