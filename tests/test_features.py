import datetime as dt

from triplens.ml import features as fe


def _hist(spark, values):
    rows = []
    for i, v in enumerate(values):
        rows.append(("t" + str(i), dt.date(2026, 3, 20), v, 100.0, 8, 20, 3, 1, 5.0))
    df = spark.createDataFrame(rows, "AdvertisedTrainIdent string, TripStartDate date, Operator string, "
                                     "DistanceKm double, start_hour int, start_day_of_month int, "
                                     "start_month int, is_weekday int, DelayMinutes double")
    from pyspark.sql import functions as F
    for c in fe.CATEGORY_COLUMNS:
        if c != "Operator":
            df = df.withColumn(c, F.lit(None).cast("string"))
    return df


def test_codes_follow_code_point_order_and_unknown_gets_class_count(spark):
    fit = _hist(spark, ["b", "Å", "Z", "Ä"])
    score = _hist(spark, ["q", None, "Z"])
    m = fe.feature_matrix(score, fit_rows=fit)
    got = sorted((r.AdvertisedTrainIdent, r.Operator_encoded) for r in m.collect())
    assert got == [("t0", 4), ("t1", 4), ("t2", 0)]
    listing = {r.value: r.code for r in fe.code_listing(fe.fit_codes(fe.raw_features(fit)))
               .where("column_name = 'Operator'").collect()}
    assert listing == {"Z": 0, "b": 1, "Ä": 2, "Å": 3, None: 4}


def test_label_and_rush_hour(spark):
    m = fe.feature_matrix(_hist(spark, ["a"])).first()
    assert m.is_rush_hour == 1 and m.is_delayed_6min == 0


def test_split_depends_only_on_key(spark):
    df = spark.range(20000).selectExpr("cast(id as string) AdvertisedTrainIdent",
                                       "date'2026-03-20' TripStartDate")
    a = fe.test_flag(df.repartition(3), 42)
    b = fe.test_flag(df.repartition(11), 42)
    share = a.where("is_test").count() / 20000
    assert abs(share - 0.2) < 0.01
    assert a.where("is_test").select("AdvertisedTrainIdent").subtract(
        b.where("is_test").select("AdvertisedTrainIdent")).count() == 0
