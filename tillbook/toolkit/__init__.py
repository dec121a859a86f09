"""Building blocks that know nothing about sales and stay balanced when one key is very hot."""
