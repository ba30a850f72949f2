"""DataFrame-to-DataFrame transforms of the retail model."""
