"""Models over cleaned orders, trained and applied with Spark ML.

* customer segments: k-means on log-scaled, standardised recency,
  frequency and spend of each customer;
* monthly revenue forecast: a linear model of log revenue on a time trend
  and month-of-year effects, fitted on the monthly history;
* days in the shop: a linear model on one-hot service, mechanic and
  check-in month, evaluated on a held-out split;
* cancellation risk: logistic regression on order and customer-history
  features, trained on cancelled against completed orders, scoring open
  orders.

Training data are built with DataFrame aggregations; the estimators are
Spark ML's distributed implementations. Splits use a hash of the order id,
so they do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from torque.functions.exact import to_money
from torque.functions.status import CANCELLED, COMPLETED, OPEN_STATUSES, completed_exact
from torque.plans.approx import sample_unit
from torque.sources.lake import new_version, read_table, work_root, write_table


def _completed(orders: DataFrame) -> DataFrame:
    return orders.filter(completed_exact(F.col("status")))


def customer_features(orders: DataFrame, customers: DataFrame, reference: Column) -> DataFrame:
    """Recency (days since last completed visit), frequency and spend per
    known customer with at least one completed visit."""
    per_customer = _completed(orders).groupBy("cliente_id").agg(
        F.count(F.lit(1)).alias("total_visitas"),
        F.sum(to_money(F.col("valor_total"))).cast("double").alias("gasto_total"),
        F.max("data_entrada").alias("ultima_visita"),
    )
    return per_customer.join(customers.select("cliente_id", "nome"), "cliente_id").withColumn(
        "dias_sem_visita", F.datediff(reference, F.col("ultima_visita"))
    )


STARTS = 5


def customer_segments(
    orders: DataFrame, customers: DataFrame, reference: Column, k: int = 4, seed: int = 7
) -> DataFrame:
    """Each customer's segment (0..k-1) from k-means on RFM features.

    A single start can end in a poor grouping, so the tightest of several is kept.
    """
    feats = customer_features(orders, customers, reference).withColumns(
        {
            "__r": F.log1p(F.greatest(F.col("dias_sem_visita"), F.lit(0)).cast("double")),
            "__f": F.log1p(F.col("total_visitas").cast("double")),
            "__m": F.log1p(F.greatest(F.col("gasto_total"), F.lit(0.0))),
        }
    )
    scale = Pipeline(
        stages=[
            VectorAssembler(inputCols=["__r", "__f", "__m"], outputCol="__raw"),
            StandardScaler(inputCol="__raw", outputCol="__x", withMean=True, withStd=True),
        ]
    )
    scaled = scale.fit(feats).transform(feats).persist()
    fitted = [
        KMeans(featuresCol="__x", predictionCol="segmento", k=k, seed=seed + i).fit(scaled) for i in range(STARTS)
    ]
    model = min(fitted, key=lambda m: m.summary.trainingCost)
    return model.transform(scaled).select(
        "cliente_id", "nome", "total_visitas", F.round("gasto_total", 2).alias("gasto_total"),
        "dias_sem_visita", F.col("segmento").cast("int").alias("segmento"),
    )


def monthly_history(orders: DataFrame) -> DataFrame:
    """Completed revenue per check-in month with a month index."""
    return _completed(orders).groupBy("ano", "mes").agg(
        F.sum(to_money(F.col("valor_total"))).cast("double").alias("receita")
    ).withColumn("t", (F.col("ano") * 12 + F.col("mes") - 1).cast("double"))


def forecast_monthly_revenue(orders: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecast completed revenue for the ``horizon`` months after the last
    month of history: log revenue = trend + month-of-year effect."""
    history = monthly_history(orders).filter(F.col("receita") > 0)
    month_dummies = [F.when(F.col("mes") == m, 1.0).otherwise(0.0).alias(f"__m{m}") for m in range(2, 13)]
    inputs = ["t"] + [f"__m{m}" for m in range(2, 13)]
    train = history.select("ano", "mes", "t", F.log("receita").alias("label"), *month_dummies)
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.01).fit(
        assembler.transform(train)
    )
    future = history.agg(F.max("t").cast("long").alias("last")).select(
        F.explode(F.sequence(F.col("last") + 1, F.col("last") + horizon)).alias("t")
    ).select(
        F.col("t").cast("double").alias("t"),
        F.floor(F.col("t") / 12).cast("int").alias("ano"),
        (F.pmod(F.col("t").cast("long"), F.lit(12)) + 1).cast("int").alias("mes"),
    )
    future = future.select("ano", "mes", "t", *month_dummies)
    scored = model.transform(assembler.transform(future))
    return scored.select(
        "ano", "mes", F.round(F.exp("prediction"), 2).alias("receita_prevista")
    ).orderBy("ano", "mes")


def _split(df: DataFrame, test_fraction: float, seed: int) -> DataFrame:
    return df.withColumn(
        "conjunto",
        F.when(sample_unit(seed, "ordem_id") < test_fraction, "teste").otherwise("treino"),
    )


def predict_service_days(orders: DataFrame, test_fraction: float = 0.2, seed: int = 11) -> DataFrame:
    """Predicted days in the shop per order from service, mechanic and
    check-in month; the model is fitted on the training split only."""
    data = _split(
        orders.select("ordem_id", "servico", "mecanico", "mes", "dias_servico"), test_fraction, seed
    ).fillna({"servico": "?", "mecanico": "?"})
    cats = ["servico", "mecanico", "mes"]
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=cats, outputCols=[f"__i_{c}" for c in cats], handleInvalid="keep"),
            OneHotEncoder(inputCols=[f"__i_{c}" for c in cats], outputCols=[f"__o_{c}" for c in cats],
                          handleInvalid="keep"),
            VectorAssembler(inputCols=[f"__o_{c}" for c in cats], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.1),
        ]
    )
    labelled = data.withColumn("label", F.col("dias_servico").cast("double"))
    model = pipeline.fit(labelled.filter(F.col("conjunto") == "treino"))
    return model.transform(labelled).select(
        "ordem_id", "servico", "mecanico", "mes", "dias_servico",
        F.round(F.greatest(F.col("prediction"), F.lit(0.0)), 2).alias("dias_previstos"),
        "conjunto",
    )


def cancellation_features(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Features of each order, of its customer's vehicle, and the share of the
    customer's orders of earlier days that were cancelled.

    Orders are joined by customer and day, so no customer's orders meet in one task.
    """
    days = orders.groupBy("cliente_id", "data_entrada").agg(
        F.count(F.lit(1)).alias("__n"),
        F.count_if(F.coalesce(F.col("status") == CANCELLED, F.lit(False))).alias("__c"),
    )
    earlier = Window.partitionBy("cliente_id").orderBy("data_entrada").rowsBetween(Window.unboundedPreceding, -1)
    history = days.select(
        "cliente_id", "data_entrada",
        F.coalesce(F.sum("__c").over(earlier) / F.sum("__n").over(earlier), F.lit(0.0)).alias("__taxa_cliente"),
    ).join(customers.select("cliente_id", "estado", "marca_veiculo", "ano_veiculo"), "cliente_id", "left")
    return orders.join(history, ["cliente_id", "data_entrada"]).withColumns(
        {
            "__valor": F.log1p(F.greatest(F.col("valor_total"), F.lit(0.0))),
            "__dias": F.col("dias_servico").cast("double"),
            "__tem_peca": F.col("peca_utilizada").isNotNull().cast("double"),
            "__idade_veiculo": F.coalesce(F.col("ano") - F.col("ano_veiculo"), F.lit(0)).cast("double"),
            "__servico": F.coalesce(F.col("servico"), F.lit("?")),
            "__pagamento": F.coalesce(F.col("pagamento"), F.lit("?")),
            "__mecanico": F.coalesce(F.col("mecanico"), F.lit("?")),
            "__estado": F.coalesce(F.col("estado"), F.lit("?")),
            "__marca": F.coalesce(F.col("marca_veiculo"), F.lit("?")),
        }
    )


def predict_cancellation(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Probability of cancellation for each open order, from a logistic
    regression fitted on cancelled (1) against completed (0) orders."""
    cats = ["__servico", "__pagamento", "__mecanico", "__estado", "__marca"]
    numeric = ["__valor", "__dias", "__tem_peca", "__taxa_cliente", "__idade_veiculo"]
    feats = cancellation_features(orders, customers).filter(F.col("status").isin(CANCELLED, COMPLETED, *OPEN_STATUSES))
    # The fit reads its rows several times; the orders are cleaned and joined only once.
    folder = new_version(f"{work_root(orders.sparkSession)}/cancellation-features")
    write_table(feats.select("ordem_id", "cliente_id", "status", "servico", *cats, *numeric), folder)
    feats = read_table(orders.sparkSession, folder)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=cats, outputCols=[f"{c}_i" for c in cats], handleInvalid="keep"),
            OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_o" for c in cats],
                          handleInvalid="keep"),
            VectorAssembler(inputCols=numeric + [f"{c}_o" for c in cats], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
        ]
    )
    train = feats.filter(F.col("status").isin(CANCELLED, COMPLETED)).withColumn(
        "label", (F.col("status") == CANCELLED).cast("double")
    )
    model = pipeline.fit(train)
    open_orders = feats.filter(F.col("status").isin(*OPEN_STATUSES))
    scored = model.transform(open_orders)
    return scored.select(
        "ordem_id", "cliente_id", "status", "servico",
        F.round(vector_to_array("probability")[1], 4).alias("prob_cancelamento"),
    )


def forecast_part_demand(orders: DataFrame) -> DataFrame:
    """Orders that will need each part per month: the three months after the
    last check-in, and the latest three as a test.

    A month's forecast is the part's mean monthly use over the twelve months
    before the forecast starts. Months of the test see no order of their own time.
    """
    month = F.col("ano") * 12 + F.col("mes") - 1
    last = orders.agg(F.max(month)).scalar()
    ago = (last - month).alias("__ago")
    uses = orders.filter(F.col("peca_utilizada").isNotNull()).groupBy("peca_utilizada", ago).agg(
        F.count(F.lit(1)).alias("__uses")
    )
    within = lambda a, b: F.coalesce(F.sum(F.when(F.col("__ago").between(a, b), F.col("__uses"))), F.lit(0))
    per_part = uses.groupBy("peca_utilizada").agg(
        (within(3, 14) / 12).alias("__before"), (within(0, 11) / 12).alias("__now"),
        *[within(k, k).alias(f"__real{k}") for k in range(3)],
    )
    rows = [
        F.struct(
            F.lit(-k).alias("__ahead"), F.col("__before" if k >= 0 else "__now").alias("uso_previsto"),
            (F.col(f"__real{k}") if k >= 0 else F.lit(None).cast("long")).alias("uso_real"),
        )
        for k in range(2, -4, -1)
    ]
    at = F.col("__ahead") + last
    return per_part.select("peca_utilizada", F.inline(F.array(*rows))).select(
        "peca_utilizada", F.floor(at / 12).cast("int").alias("ano"), (at % 12 + 1).cast("int").alias("mes"),
        "uso_previsto", "uso_real",
    )
