"""Data quality checks that detect source issues and measure their impact on downstream layers."""
