SELECT date, hour, host FROM traffic
