"""Image classifiers. The jobs accept any object that implements the `base.Model` protocol."""
