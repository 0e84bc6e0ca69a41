"""Pizza delivery analytics: order table cleaning, plus order, courier and financial metrics."""
